import os
import random

import numpy as np
from tokenizers import Tokenizer

from courtline.llm.byte_pairs import decode, encode, tokenizer, tokenizer_text


def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_the_tokenizers_library():
    own, other, pick = tokenizer(tokenizer_text()), library(), random.Random(3)
    signs = ["the", " a", "  ", "\n", "\t", "'ll", "'s", "é", "ñ", "ß", "12", "³", "Ⅷ", "東京", "\U0001f600", "\x85", "\xa0", " ", "\x1c", "_",
             "<|endoftext|>", "<|endof", "$$$", "ing", "Th", "́", "٣", "​", "\x00"]
    texts = ["".join(pick.choice(signs) for _ in range(pick.randrange(40))) for _ in range(3000)]
    texts += ["a" * 5000, "abc" * 3000, "é" * 999, " " * 300 + "x"]
    for text, want in zip(texts, other.encode_batch(texts, add_special_tokens=False)):
        ids = own.encode(text)
        assert np.frombuffer(ids, dtype="<u4").tolist() == want.ids, text
        assert own.decode(ids) == text == other.decode(want.ids, skip_special_tokens=False)


def test_every_character_is_split_like_the_library():
    own, other = tokenizer(tokenizer_text()), library()
    codes = [c for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    texts = [f"a{chr(c)}b 1{chr(c)}2 {chr(c)} " for c in codes]
    wrong = [hex(c) for c, text, want in zip(codes, texts, other.encode_batch(texts, add_special_tokens=False))
             if np.frombuffer(own.encode(text), dtype="<u4").tolist() != want.ids]
    assert not wrong, (len(wrong), wrong[:40])


def test_odd_rows(spark, odd_documents):
    other = library()
    got = {r.doc_id: (r.n_tokens, r.text) for r in decode(encode(odd_documents)).collect()}
    assert got == {r.doc_id: (len(other.encode(r.text or "").ids), r.text or "") for r in odd_documents.collect()}
    assert decode(encode(odd_documents.limit(0))).count() == 0
