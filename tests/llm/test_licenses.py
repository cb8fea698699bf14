import re

from courtline.llm.licenses import PHRASES, Automaton, scan_licenses, words_of


def test_templates_skip_optional_and_free_regions_only():
    notice = Automaton.compile("x", "copyright <<optional>>c<</optional>> <<any:3>> all rights <<optional>>are<</optional>> reserved")
    for text, accepted in {
        "copyright c some body all rights reserved": True, "copyright all rights are reserved now": True,
        "copyright a b c all rights reserved": True, "copyright a b c d e all rights reserved": False,
        "copyright c x all rights not reserved": False, "copyright all rights": False,
    }.items():
        assert notice.accepts(text.encode().split(), 0) is accepted, text


def test_phrases_and_labels(spark):
    texts = [
        "Released UNDER the MIT-License. under the mit license", "Licensed under the Apache License, Version 2.0.",
        "cc by\nnc cc by nc", "a cc by ncé", "This work is licensed under the GNU General Public License, version 3.",
        None, "", "under the mit license " * 500,
    ]
    got = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    for row, text in zip(got, texts):
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        assert [w.decode() for w in words_of((text or "").encode())] == words
        places = [i for phrase in PHRASES for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        assert (row.n_words, row.places) == (len(words), sorted(places))
    assert [r.template_labels for r in got[:5]] == [["mit"], ["apache-2"], [], [], ["gpl-3"]]
    assert [r.phrase_labels for r in got[:4]] == [["mit"], ["apache-2"], ["cc-by-nc"], []]
    assert got[4].score > 0 and got[5].score == 0


def test_odd_rows(spark, odd_documents):
    assert scan_licenses(odd_documents).count() == odd_documents.count()
    assert scan_licenses(odd_documents.limit(0)).count() == 0
