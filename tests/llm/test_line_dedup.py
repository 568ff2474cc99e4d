"""Repeated lines: the largest document keeps them; any batching gives the same index."""

from ledgerflow.llm.line_dedup import drop_repeated_lines, index_lines, line_table

LINE = "This line is long enough to count as one that repeats."


def test_largest_document_keeps_the_line(docs):
    texts = [f"own {i}\n  {LINE.upper() if i % 2 else LINE}\t\nend" for i in range(6)] + [None, "", f"{LINE}\n{LINE}", "short\nshort"]
    found = {r.row.doc_id: r for r in drop_repeated_lines(docs(texts)).collect()}
    assert [found[i].kept for i in range(6)] == [f"own {i}\nend" for i in range(6)]
    assert (found[8].kept, found[8].n_dropped) == (texts[8], 0)
    assert (found[6].kept, found[6].n_lines, found[7].n_lines) == ("", 1, 1)


def test_lines_of_few_documents_stay(docs):
    found = drop_repeated_lines(docs([LINE] * 4 + [f"{LINE}!"])).collect()
    assert all(r.n_dropped == 0 for r in found)


def test_index_does_not_depend_on_batches(docs):
    texts = [f"{LINE} number {i % 7}\n{LINE}" for i in range(40)]
    lines = line_table(docs(texts), "doc_id", "text", 40).cache()
    one, many = (sorted(map(tuple, index_lines(lines, n).lines().collect())) for n in (1, 9))
    assert one == many and len(one) == 8


def test_no_documents(docs):
    assert drop_repeated_lines(docs([])).count() == 0
