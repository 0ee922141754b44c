from sondeqc.llm.templates import DOCUMENTS, recurring_lines, without_recurring_lines


def prose(i, n=3):
    return [" ".join(f"w{chr(97 + (i * 7 + j) % 26)}{chr(97 + i // 26)}{chr(97 + k)}" for k in range(9 + j)) for j in range(n)]


def test_recurring_templates_go_and_copies_stay(corpus):
    rows, expected = [(900, None), (901, ""), (902, "\n\n"), (None, "page 1 of 9")], set()
    for i in range(DOCUMENTS + 5):
        lines = prose(i)
        lines.insert(i % 4, f"Page {i} of {i + 3}")
        lines.insert(2, f"This text was sent by {'abcdefghijklmnopq'[i]}son to all who asked for it")
        rows.append((i, "\n".join(lines)))
        expected |= {(i, lines.index(x)) for x in lines if x.startswith(("Page", "This"))}
        rows.append((100 + i, "\n".join(prose(80))))  # a copied document
    found = {(r.doc_id, r.line) for r in recurring_lines(corpus(rows)).collect()}
    assert found == expected
    docs = corpus(rows).selectExpr("*", "'de' as template", "7 as lines_removed")
    kept = {r.doc_id: r for r in without_recurring_lines(docs).collect()}
    assert len(kept) == len(rows) and kept[900].text is None and kept[902].text == "\n\n"
    assert kept[3].text.split("\n") == prose(3) and kept[3].lines_removed == 2 and kept[3].template == "de"
    assert kept[103].text.split("\n") == prose(80)


def test_all_lines_of_a_footer_go(corpus):
    footer = ["Send us a note", "All rights reserved by us", "Made with care in the old town"]
    rows = [(i, "\n".join([*prose(i, 1 + i % 3), *footer])) for i in range(DOCUMENTS + 5)]
    found = {(r.doc_id, r.line) for r in recurring_lines(corpus(rows)).collect()}
    assert found == {(i, 1 + i % 3 + j) for i in range(DOCUMENTS + 5) for j in range(3)}


def test_a_notice_goes_from_a_large_group_of_copies_too(corpus):
    texts = [*map(prose, range(DOCUMENTS + 2)), *[prose(3)] * 60]
    rows = [(i, "\n".join([*lines, "All rights reserved by us"])) for i, lines in enumerate(texts)]
    found = {(r.doc_id, r.line) for r in recurring_lines(corpus(rows)).collect()}
    assert found == {(i, 3) for i in range(len(rows))}


def test_edited_copies_count_once(corpus):
    def edited(i):
        lines = [" ".join(f"{x}{k}" for k in "abcdefghijklmnopqrstuvwxyzabcdefghijklmn") for x in ("v", "w")]
        words = lines[i % 2].split()
        words.insert(i % 40, "so" + "abcdefghijklmnopqrstuvwxyz"[i % 26])
        return "\n".join([" ".join(words) if j == i % 2 else x for j, x in enumerate(lines)])

    assert recurring_lines(corpus([(i, edited(i)) for i in range(50)])).count() == 0


def test_a_notice_in_few_documents_with_copies_stays(corpus):
    rows = [(i, "\n".join([*prose(i % 4), "All rights reserved by us"])) for i in range(12 * DOCUMENTS)]
    assert recurring_lines(corpus(rows)).count() == 0


def test_templates_in_too_few_documents_stay(corpus):
    rows = [(i, "\n".join([*prose(i), "All rights reserved by us"])) for i in range(DOCUMENTS - 1)]
    assert recurring_lines(corpus(rows)).count() == 0


def test_a_refrain_within_one_document_stays(corpus):
    text = "\n".join(x for i in range(40) for x in (*prose(i, 1), "and so say all of us"))
    assert recurring_lines(corpus([(1, text)])).count() == 0


def test_empty_table(corpus):
    assert without_recurring_lines(corpus([])).count() == 0


def test_lines_of_five_words_share_a_template_if_four_agree(corpus):
    rows = [(i, "\n".join([*prose(i), f"Sent by our friend {'abcdefghijklmnopq'[i]}son"])) for i in range(DOCUMENTS + 5)]
    docs = corpus(rows).selectExpr("*", "'own' as _id")
    kept = without_recurring_lines(docs).collect()
    assert all(r.lines_removed == 1 and r.text.split("\n") == prose(r.doc_id) and r._id == "own" for r in kept) and len(kept) == len(rows)
