"""Repeated passages, page boilerplate and licence notices against plain loops."""

import random
from collections import defaultdict

from cohortkit.llm import boilerplate, licences, passages


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n))


def sentences(rng, n):
    return " ".join(words(rng, 9).capitalize() + "." for _ in range(n))


def test_passages_stay_once(spark):
    """Made-up documents, some with a shared passage in the middle of a sentence."""
    rng = random.Random(1)
    shared = [sentences(rng, 7) for _ in range(4)]
    rows, clean = [], {}
    for i in range(80):
        before, after = words(rng, 20), words(rng, 20)
        inside = rng.choice([*shared, ""])
        rows.append((i, f"{before} {inside} {after}\nShort line.", "x"))
        clean[i] = (before, inside, after)
    rows += [(100, None, "x"), (101, "", "x"), (102, "Ab. " * 30_000, "x"), (None, rows[0][1], "x"), (0, rows[0][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed string").repartition(5)
    found = passages.remove_repeats(docs, column="spans").collect()
    assert len(found) == len(rows)
    original, seen = {r[0]: r[1] for r in rows}, defaultdict(list)
    for r in found:
        text, cut = original[r["doc_id"]], r["spans"]
        if text:
            parts, at = [], 0
            for s in cut:
                parts.append(text[at:s["start"]])
                at = s["end"]
            assert r["text"] == "".join(parts) + text[at:]
        for p in shared:
            if p in (r["text"] or ""):
                seen[p].append(r["doc_id"])
        if r["doc_id"] in clean:
            before, _, after = clean[r["doc_id"]]
            assert before in r["text"] and after in r["text"]
    assert {p: set(ids) for p, ids in seen.items()} == {p: {min(i for i, c in clean.items() if c[1] == p)} for p in shared}
    assert passages.remove_repeats(docs.limit(0), column="spans").count() == 0


def test_white_space_is_no_difference_and_no_word(spark):
    """Made-up lines: one repeats with other blanks, one is short but for its blanks."""
    texts = ["one two three four five six\n", "one  two\tthree four five   six \n", "Read    more    here\n", "Read    more    here\n"]
    found = passages.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert dict(found.select("doc_id", "text").collect()) == {0: texts[0], 1: "", 2: texts[2], 3: texts[3]}


def test_words_seen_apart_stay(spark):
    """Made-up text in capitals: all its words were seen before, but never together."""
    rng = random.Random(2)
    names = [words(rng, 1).upper() for _ in range(60)]
    mixed = " ".join(rng.sample(names, 60))
    rows = [(i, f"{words(rng, 5)} {name} {words(rng, 5)}") for i, name in enumerate(names)]
    rows += [(100, mixed), (101, f"{words(rng, 9)} {mixed}")]
    found = dict(passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "text").collect())
    assert found.pop(101) == rows[-1][1].removesuffix(mixed)
    assert found == dict(rows[:-1])


def test_passage_ends_go_too(spark):
    """Made-up passage of one long sentence and short ones after it."""
    rng = random.Random(3)
    passage = f"{words(rng, 40).capitalize()}. {words(rng, 7).capitalize()}. {words(rng, 3).capitalize()}. "
    rows = [(i, f"{words(rng, 9)} {passage}{words(rng, 9).capitalize()}") for i in range(2)]
    found = dict(passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "text").collect())
    assert found == {0: rows[0][1], 1: rows[1][1].replace(passage, "")}


def test_repeated_lines_go(spark):
    """Made-up lines of a few and of more words between lines of their own."""
    rng = random.Random(4)
    notice, short = "Follow us for More News from Here.", "Read more here"
    rows = [(i, f"{words(rng, 9)}\n{notice}\n{words(rng, 8)}\n{short}\n{words(rng, 3)} {notice}") for i in range(3)]
    rows.append((3, f"{words(rng, 6)}\n\n{notice.upper()}"))
    found = dict(passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "text").collect())
    assert found == {0: rows[0][1], 1: rows[1][1].replace(notice + "\n", ""), 2: rows[2][1].replace(notice + "\n", ""),
                     3: rows[3][1].removesuffix(notice.upper())}


def test_lines_on_many_sites_go(spark):
    rng, rows = random.Random(2), []
    lines = {f"line {k}": k for k in range(1, 60, 2)}
    for i in range(400):
        host = f"{rng.choice(['www.', ''])}s{i % 60}.example"
        shown = [t for t, sites in lines.items() if i % 60 < sites]
        rows.append((i, f"http://{host}/p?x", "<script>var a='<p>'</script><ul>" + "".join(f"<li>{t} &amp; x</li>" for t in shown) + f"</ul><p>own {i}", "z"))
    rows += [(None, None, None, "z"), (1, "", "", "z"), rows[3]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, site string").repartition(4)
    found = boilerplate.remove_boilerplate(pages, 10).collect()
    assert len(found) == len(rows)
    for r in found:
        if r["url"]:
            i = r["page_id"]
            want = [f"{t} & x" for t, sites in lines.items() if i % 60 < sites <= 10] + [f"own {i}"]
            assert r["text"].split("\n") == want
            assert r["removed_lines"] == sum(i % 60 < s for s in lines.values() if s > 10)
    assert boilerplate.remove_boilerplate(pages.limit(0)).count() == 0


def test_licence_notices(spark):
    rng, rows, want = random.Random(3), [(-1, None, "x"), (-2, "", "x"), (-3, "License " * 20_000, "x"), (-4, "MIT", "x")], {}
    notices = [(name, t) for name, texts in licences.TEMPLATES.items() for t in texts]
    for i in range(120):
        name, notice = rng.choice(notices)
        if i % 3 == 0:
            name, notice = None, "Licensed to nobody under no terms at all."
        rows.append((i, f"é {words(rng, rng.randrange(0, 300))} {notice.upper() if i % 7 == 1 else notice} {words(rng, 40)}", "x"))
        want[i] = (name, rows[-1][1].index(notice[:20]) if i % 7 != 1 else None)
    docs = spark.createDataFrame(rows, "doc_id long, text string, licences string").repartition(4)
    for r in licences.find_licences(docs, column="found").collect():
        name, start = want.get(r["doc_id"], (None, None))
        assert [f["licence"] for f in r["found"]] == ([name] if name else [])
        assert not name or start is None or r["found"][0]["start"] == start


def test_each_notice_names_its_own_licence():
    rng, index = random.Random(8), licences.TemplateIndex(licences.TEMPLATES)
    for name, notices in licences.TEMPLATES.items():
        for notice in notices:
            assert [f["licence"] for f in index.licences(f"{words(rng, 50)} {notice} {words(rng, 50)}")] == [name]
    assert {"GPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0", "ISC"} <= set(licences.TEMPLATES)
