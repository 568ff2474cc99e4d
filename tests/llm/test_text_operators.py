"""Quality rules, license notices, page text, benchmark leaks and SentencePiece spans on small made-up texts."""

import os
import random

import pytest

from ledgerflow.llm.decontamination import MAX_EDITS, _packed, drop_contaminated, edits_inside, find_items
from ledgerflow.llm.html_text import content_side, main_text
from ledgerflow.llm.licenses import scan_licenses
from ledgerflow.llm.quality import judge, keep_good
from ledgerflow.llm.sentencepieces import MODEL, encode


def prose(seed, words=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9))) for _ in range(words))


def test_quality_measures(docs):
    texts = [prose(1), None, "", "a b c d e a b c d e x y z", "# one\n# one\n \n \n$ two"]
    found = {r.row.doc_id: r for r in judge(docs(texts)).collect()}
    assert found[0].kept and not found[1].kept and not found[2].kept
    assert (found[3].n_words, found[3].n_repeat_words, found[3].base_failed) == (13, 10, True)
    assert (found[4].n_symbols, found[4].n_dup_lines, found[4].word_chars) == (3, 1, 12)


def test_host_convicts_only_documents_that_fail_a_rule(docs):
    marked = [prose(i).replace(" ", " # ", 30) for i in range(60)]
    bad = docs(marked + [prose(99)], source="bad")
    good = docs([prose(100 + i) for i in range(60)] + [marked[0]], source=None)
    kept = keep_good(bad.unionByName(good))
    assert kept.columns == bad.columns
    assert sorted((r.source or "", r.doc_id) for r in kept.collect()) == [("", i) for i in range(61)] + [("bad", 60)]
    assert keep_good(docs([])).count() == 0


def test_license_labels(docs):
    texts = ["x CC BY 4.0, cc by. All rights reserved", "Released under the MIT License.", None, "ccby and CC-BY",
             "Permission is hereby granted, free of charge, to any person who gets a copy of this software and associated "
             "documentation files, to deal in the Software without restriction"]
    found = {r.doc_id: r for r in scan_licenses(docs(texts)).collect()}
    assert (found[0].n_base, found[0].first_word, found[0].last_word, found[0].base_labels) == (3, 1, 7, "cc-by,reserved")
    assert (found[1].n_base, found[1].labels) == (0, "mit")
    assert (found[2].n_words, found[2].first_word, found[2].labels, found[2].score) == (0, None, "", 0.0)
    assert found[3].n_base == 1
    assert found[4].labels == "mit" and 0.5 < found[4].score < 1
    assert scan_licenses(docs([])).count() == 0


def test_notices_of_other_licenses_and_versions_get_no_label(docs):
    texts = ["It is licensed under the Mozilla Public License, version 2.0.", "licensed under the GNU General Public License version 2 only",
             "Licensed under the Apache License, Version 1.1", "It was released under the MIT Press imprint in 1990",
             "This work is licensed under the Common Public License, version 3", "Licensed under the Apache Public License, Version 2.0",
             "Licensed under the terms of the Apache License, Version 2.0", "now released, under the MIT license!"]
    found = {r.doc_id: r.labels for r in scan_licenses(docs(texts)).collect()}
    assert [found[i] for i in range(8)] == ["", "gpl", "", "", "", "apache-2.0", "apache-2.0", "mit"]
    own = scan_licenses(docs(texts), notices=[("mpl", "Licensed under the Mozilla Public License")]).where("labels = 'mpl'")
    assert [r.doc_id for r in own.collect()] == [0]


def test_inserted_words_change_the_license(docs):
    creative = "This work is {}licensed under a Creative Commons {} 4.0 International License"
    names = {"Attribution": "cc-by", "Attribution-NonCommercial": "cc-by-nc", "Attribution-Share Alike": "cc-by-sa",
             "Attribution-NoDerivatives": "cc-by-nd", "Attribution-NonCommercial-ShareAlike": "cc-by-nc-sa",
             "Attribution-Non-Commercial-NoDerivs": "cc-by-nc-nd"}
    texts = [f"{prose(i)} {creative.format('', name)}. It is not for sale." for i, name in enumerate(names)]
    found = {r.doc_id: r for r in scan_licenses(docs([*texts, creative.format("not ", "Attribution")])).collect()}
    assert [found[i].labels for i in range(7)] == [*names.values(), ""]
    assert found[1].score == 1 and found[6].score == 0


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p", ""), ("</p></div>", ""),
    ("<title>T</title><nav><a href=/>Home</a></nav><div class=ad>Buy this great thing now, all of you.</div><article><h1>Title</h1>"
     "<p>A  first\nparagraph &amp; more of <b>the</b>\ntext.<p>Short.</article><div id=comments><p>Nice text, I liked it a lot.</div>"
     "<footer>&copy; all of us</footer>", "Title\nA first paragraph & more of the text.\nShort."),
    ("<article><p>An icon <svg class='a>b' width=9 /> stands before this text.<p>And <svg><path d=''/>none</svg> one more is in this line.</article>",
     "An icon stands before this text.\nAnd one more is in this line."),
    ("<article><p>It was cut off in the middle of a sentence", "It was cut off in the middle of a sentence"),
])
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("before, after", [
    ("<form id=aspnetForm>", "</form>"), ("<div class='layout has-sidebar'>", "</div>"),
    ("<main><form><div class=with-menu>", "</div></form></main>")])
@pytest.mark.parametrize("element", ["article", "div"])
def test_wrappers_keep_their_text(before, after, element):
    text = prose(1, 100) + "."
    page = (f"{before}<nav><a href=/>Home</a></nav><{element}><p>{text}</p></{element}><aside><p>Other things to read.</p></aside>"
            f"<div class=newsletter><p>Get our letter every week.</p></div>{after}")
    assert main_text(page) == text
    thread = f"<div id=comments><p>{prose(2, 900)}.</p></div>"
    assert main_text(f"<{element}><p>{text}</p></{element}>{thread}") == text
    assert main_text(f"{before}<article><p>{text}</p></article>{after}{thread}") == text


def test_cut_is_minimal():
    rng = random.Random(4)
    for _ in range(60):
        n = rng.randint(1, 7)
        scores = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [{} for _ in range(n)]
        for a in range(n):
            for b in range(a):
                if rng.random() < 0.6:
                    edges[a][b] = edges[b][a] = rng.uniform(0, 2)

        def cost(side):
            return (sum(max(-s, 0) if side[i] else max(s, 0) for i, s in enumerate(scores))
                    + sum(w for a in range(n) for b, w in edges[a].items() if b < a and side[a] != side[b]))

        best = min(cost([k >> i & 1 for i in range(n)]) for k in range(1 << n))
        assert cost(content_side(scores, edges)) == pytest.approx(best)


def test_edit_distance_inside():
    def plain(item, window):
        row = [0] * (len(window) + 1)
        for i, a in enumerate(item, 1):
            above, row = row, [i]
            for j, b in enumerate(window, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
        return min(row), row.index(min(row))

    rng = random.Random(3)
    items, windows = [b"kitten", b"abc"], [b"the sitting cat", b""]
    for size in (1, 5, 63, 64, 65, 128, 129, 200) * 8:
        items.append(bytes(rng.choices(b"ab c\0", k=size)))
        copy = bytes(c for c in items[-1] if rng.random() < 0.9)
        windows.append(bytes(rng.choices(b"abz", k=rng.randrange(20))) + copy + bytes(rng.choices(b"abz", k=rng.randrange(20))))
    edits, ends = edits_inside(items, windows)
    assert (edits[0], ends[0], edits[1], ends[1]) == (2, 10, 3, 0)
    assert [*zip(edits, ends)] == [plain(i, w) for i, w in zip(items, windows)]


def test_edited_benchmark_items_are_found(spark, docs):
    items = spark.createDataFrame([(i, prose(i, 25)) for i in range(30)] + [(98, None), (99, "short")], "item_id long, text string")
    rng = random.Random(8)
    texts = []
    for i in range(30):
        copy = list(prose(i, 25))
        for _ in range(len(copy) // 20):
            copy[rng.randrange(len(copy))] = rng.choice("xyz ")
        texts.append(f"{prose(1000 + i)} {''.join(copy).upper()}\n{prose(2000 + i)}")
    clean = [prose(3000 + i, 300) for i in range(30)] + [None, "", "short"]
    table = _packed(docs(texts + clean), "text")
    found = {(r.row.doc_id, r.item) for r in table.join(find_items(table, items), ["part", "row_id"]).collect()}
    assert all(d == i for d, i in found) and len(found) >= 28
    assert drop_contaminated(docs(clean), items).count() == len(clean)
    assert drop_contaminated(docs(texts), items.limit(0)).count() == len(texts)


def edited(text, edits, rng):
    """``text`` with some characters replaced, inserted or dropped at random places."""
    copy = list(text)
    for _ in range(edits):
        at = rng.randrange(len(copy))
        copy[at:at + rng.randrange(2)] = rng.choice(["", "q", "x", "z"])
    return "".join(copy)


@pytest.mark.parametrize("size", [40, 60, 100, 250])
def test_copies_with_all_allowed_edits_are_found(spark, docs, size):
    rng = random.Random(size)
    texts = [prose(i, 80)[:size - 1] + "." for i in range(200)]
    items = spark.createDataFrame([*enumerate(texts)], "item_id long, text string")
    copies = [f"{prose(1000 + i)} {edited(t, int(MAX_EDITS * size), rng)} {prose(2000 + i)}" for i, t in enumerate(texts)]
    table = _packed(docs(copies), "text")
    found = {(r.row.doc_id, r.item) for r in table.join(find_items(table, items), ["part", "row_id"]).collect()}
    assert all(d == i for d, i in found) and len(found) >= 196


def test_items_without_spaces_are_found_inside_lines(spark, docs):
    # Made-up strings of Chinese characters.
    rng = random.Random(5)
    texts = ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(20)) for _ in range(60)]
    items = spark.createDataFrame([*enumerate(texts[:20])], "item_id long, text string")
    inside = [texts[20 + i] + texts[i] + texts[40 + i] for i in range(20)]
    assert drop_contaminated(docs(inside + texts[20:]), items).count() == 40


def test_exact_copies_of_short_items_are_found(spark, docs):
    texts = ["What is 2 + 2?", "Name the capital of France.", "\u4f60\u597d\u5417\uff1f"]
    items = spark.createDataFrame([*enumerate(texts)], "item_id long, text string")
    near = ["What is 3 + 2?", "Name the capital of Greece.", "\u4f60\u597d"]
    inside = [f"{prose(i)}{t.upper()}{prose(9 + i)}" for i, t in enumerate(texts)]
    assert [r.text for r in drop_contaminated(docs(near + inside + texts), items).orderBy("doc_id").collect()] == near


def test_pieces_cover_the_text(docs):
    texts = [None, "", " a  b\n", "Größe 日本 \U0001F600 \x01", prose(1)]
    found = {r.row.doc_id: r for r in encode(docs(texts), os.path.join(os.environ["TOKENIZER_DIR"], MODEL)).collect()}
    for i, text in enumerate(texts):
        assert found[i].decoded == (text or "") and len(found[i].ids) == len(found[i].ends)
        assert list(found[i].ends) == sorted(found[i].ends) and (not text or found[i].ends[-1] == len(text.encode()))
    assert encode(docs([]), os.path.join(os.environ["TOKENIZER_DIR"], MODEL)).count() == 0
