"""Inputs that are rare but come up in a large corpus. All texts and addresses are made up for the tests."""

import pytest

from tidewater.llm import line_duplicates, main_text, pseudonyms


@pytest.mark.parametrize("declaration", ["<![foo[x]]>", "<![if !IE]>", "<![", "<!foo>", "<![CDATA[x]]>", "<![endif]-->"])
def test_unknown_declarations_do_not_end_the_run(declaration):
    page = f"<html><body>{declaration}<article><h1>Tides</h1><p>The sea rises twice a day, as everyone knows.</p></article></body></html>"
    text = main_text.main_text(page)
    assert declaration == "<![" or "The sea rises twice a day, as everyone knows." in text


def test_blank_lines_of_all_kinds_stay(spark):
    texts = ["first line of the first text\r\n\r\nshared line of both the texts\r\n", "another line in a second text\r\n\r\n\t\nshared line of both the texts\r\n"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_duplicates.dedup_lines(df).collect()}
    assert got[0] == texts[0] and got[1].startswith("another line in a second text\r\n\r\n\t\n") and "shared" not in got[1]


def test_long_values_change_from_start_to_end():
    value = "abcdefghijklmnopqrstuvwxyz" * 12
    changed = pseudonyms.permuted_characters(value, b"k" * 32, "mail")
    assert len(changed) == len(value)
    for start in range(0, len(value), 26):
        assert sum(a == b for a, b in zip(value[start : start + 26], changed[start : start + 26])) < 10
