from collections import Counter

from courtline.llm.site_lines import drop_site_lines


def test_equals_counting_lines_of_each_site(spark):
    rows = []
    for i in range(60):
        site = None if i % 5 == 0 else f"s{i % 3}"
        lines = [f"Own text number {i} that no other page has, long enough to stand alone.", " Menu of the site " if i % 2 else "About us", "", f"again {i % 30}"]
        rows.append((i, site, "\n".join(lines), None))
    rows += [(100 + i, "s1", "copied page\nwith two lines", None) for i in range(9)] + [(200, "s1", None, None), (201, "s1", "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string, common int")
    got = {r.doc_id: r.text for r in drop_site_lines(frame, ratio=0.1).collect()}
    pages = {(site, text) for _, site, text, _ in rows}
    sites = Counter(site for site, _ in pages)
    shown = Counter((site, line) for site, text in pages for line in {x.strip() for x in (text or "").split("\n")})
    for doc_id, site, text, _ in rows:
        if text:
            kept = "\n".join(x for x in text.split("\n") if not x.strip() or shown[site, x.strip()] < 3 or shown[site, x.strip()] <= 0.1 * sites[site])
            text = kept if kept.strip() else text
        assert got[doc_id] == text
    assert "Menu of the site" not in got[1] and got[100] == "copied page\nwith two lines"


def test_short_pages_lose_a_long_menu(spark):
    menu = "\n".join(f"Menu entry {i} that leads to another part of the site" for i in range(20))
    rows = [(i, "s", f"{menu}\nNote {i}.") for i in range(10)] + [(10, "s", menu)]
    rows += [(20 + i, "s", "Story that was posted again\nand again") for i in range(9)] + [(30, "s", "Story that was posted again\nwith a comment")]
    got = {r.doc_id: r.text for r in drop_site_lines(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert got == {i: f"Note {i}." if i < 10 else text for i, _, text in rows}


def test_odd_rows(spark, odd_documents):
    cleaned = drop_site_lines(odd_documents)
    assert cleaned.columns == odd_documents.columns
    assert {r.doc_id for r in cleaned.collect()} == {r.doc_id for r in odd_documents.collect()}
    assert drop_site_lines(odd_documents.limit(0)).count() == 0


def test_blank_lines_with_carriage_returns_stay(spark):
    rows = [(i, "s", f"Menu\r\n\r\nText {i}\r\n \t\r\nend {i}") for i in range(9)]
    got = {r.doc_id: r.text for r in drop_site_lines(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert got == {i: text.removeprefix("Menu\r\n") for i, _, text in rows}
