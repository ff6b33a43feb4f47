"""The document operators against brute force, exact round trips and held-out accuracy.

All texts, names, numbers and credentials are made up for the tests.
"""

import base64
import gzip
import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tidewater.llm import (
    benchmark_overlap,
    language_model,
    line_duplicates,
    main_text,
    near_duplicates,
    pseudonyms,
    quality_rules,
    secret_spans,
    source_mixing,
    token_archive,
)

DOCUMENTS = "doc_id long, text string, lang string, source string, kept string, id string"


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Plain texts, near copies, exact copies, and odd ones: null, empty, blank, very long."""
    rng = random.Random(5)
    out = [None, "", " \n\t", "one", "One two", "x" * 50_000, " ".join(words(rng, 20_000))]
    for _ in range(12):
        base = words(rng, 120)
        out.append(" ".join(base))
        for edits in (0, 1, 3, 8):
            copy = base.copy()
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "changed"
            out.append(" ".join(copy))
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", f"s{i % 3}" if i % 5 else None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def test_near_duplicates_match_all_pairs(documents, texts):
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.group_near_duplicates(documents, 3, 85).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    kept = near_duplicates.drop_near_duplicates(documents, 3, 85)
    assert kept.columns == documents.columns and kept.count() == len(set(group))


def test_main_text_keeps_the_article_only():
    page = (
        "<html><body><div class='menu'><a>Home</a></div><article><h1>Salt &amp; tides</h1><p>First\n paragraph.<p>Short."
        "<form>Sign up</form></article><div id='comments'><p>I disagree with all of this, at length.</p></div>"
    )
    assert main_text.main_text(page) == "Salt & tides\n\nFirst paragraph.\n\nShort."
    assert [main_text.main_text(p) for p in (None, "", "<p>", "bare text")] == ["", "", "", "bare text"]


@pytest.mark.parametrize("start, end", [
    ("<div class='content-sidebar-wrap'>", "</div>"), ("<div class='no-sidebar'>", "</div>"),
    ("<form action='/'>", "</form>"), ("<form><div class='has-sidebar'>", "</div></form>"),
])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text_is_found_inside_wrappers(start, end, tag):
    page = (
        f"<body><nav><a>Home</a></nav>{start}<{tag}><p>The tide turns twice a day, and with it the salt.</p></{tag}>"
        f"<div class='sidebar'><a>More</a></div><form>Sign up</form>{end}<div class='site-footer'>Imprint</div></body>"
    )
    assert main_text.main_text(page) == "The tide turns twice a day, and with it the salt."


def test_token_archive_round_trip(spark, documents, texts, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_archive.write_token_archive(documents, file, f"{scratch}/a")
    index = {r.doc_id: r for r in token_archive.read_archive_index(spark, f"{scratch}/a").collect()}
    start = 0
    tokenizer = Tokenizer.from_file(file)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_archive.END_ID]
        crc = zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))
        assert (index[i].start, index[i].n_tokens, index[i].ids_crc32) == (start, len(ids), crc)
        start += len(ids)
    assert token_archive.read_document_ids(spark, f"{scratch}/a", i) == ids


def test_every_prefix_of_the_mix_is_less_than_a_block_off():
    turns = source_mixing.whole_turns({"a": 5, "b": 3, None: 1.5, "c": 0.01})
    slots = source_mixing.period_slots(turns)
    period = sum(turns.values())
    order = {slot: s for s, mine in slots.items() for slot in mine}
    assert sorted(order) == list(range(period))
    done = dict.fromkeys(turns, 0)
    for t in range(period):
        done[order[t]] += 1
        assert all(abs(done[s] - n * (t + 1) / period) < 1 for s, n in turns.items())


def test_mixing_keeps_every_document(documents):
    mixed = source_mixing.mix_sources(documents)
    assert mixed.columns == documents.columns
    assert sorted(mixed.collect(), key=str) == sorted(documents.collect(), key=str)


def test_secrets_under_layers_map_to_the_original():
    inner = base64.b64encode(gzip.compress(b"my password = hunter2hunter2 and more text")).decode()
    text = f'token: "abcdefgh12" x {inner} secret%3Dzzzzzzzz9 password=short'
    base, found, _, closed = secret_spans.find_secrets(text)
    assert [text[a:b] for _, a, b in base] == ['token: "abcdefgh12']
    assert [text[a:b] for _, a, b in found] == ['token: "abcdefgh12', inner, "secret%3Dzzzzzzzz9"] and closed == 0


def test_secrets_in_common_forms_of_base64_are_found():
    # the credentials are made up for this test
    secret, filler = b"password = hunter2hunter2", bytes(range(128, 256))
    noise = random.Random(3).randbytes(300)
    wrapped = base64.encodebytes(b"x" * 45 + b" " + secret + b" " + b"y" * 60).decode()
    texts = [
        wrapped, base64.encodebytes(gzip.compress(noise + secret)).decode(),
        *("/" + "c" * n + "/" + base64.b64encode(secret).decode() for n in range(1, 5)),
        *(base64.b64encode(data).decode() for data in (
            b"\xef\xbb\xbf" + secret, secret + b"\0", filler + secret + filler, secret.decode().encode("utf-16"),
            gzip.compress(b"first") + gzip.compress(secret),
        )),
    ]
    for text in texts:
        _, found, _, closed = secret_spans.find_secrets(f"See {text} there")
        assert [kind for kind, _, _ in found] == ["assign"] and closed == 0, text


def test_lines_within_an_edit_are_removed(spark):
    rows = [(1, "A line that several texts have.\n\nshort\nshort"), (2, "A line that several texts hav.\nown"), (3, None), (4, "short")]
    got = line_duplicates.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == {1: "A line that several texts have.\n\nshort", 2: "own", 3: None, 4: ""}


@pytest.mark.parametrize("shard_tokens", [language_model.SHARD_TOKENS, 100])
def test_language_model_matches_its_formulas(documents, texts, monkeypatch, shard_tokens):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", shard_tokens)
    count, pairs, scored = {}, {}, language_model.score_documents(documents).collect()
    tokens = {i: [*(t or "").lower().split(), None] for i, t in enumerate(texts)}
    for i, mine in tokens.items():
        if zlib.crc32(str(i).encode()) % 10:
            for v, w in zip([None, *mine], mine):
                count[w] = count.get(w, 0) + 1
                pairs[v, w] = pairs.get((v, w), 0) + 1
    whole = sum(count.values()) + 0.1 * (len(count) + 1)
    assert len(scored) == len(texts)
    for r in scored:
        mine = tokens[r.doc_id]
        chance = [(count.get(w, 0) + 0.1) / whole for w in mine]
        assert r.n_known == sum(w in count for w in mine)
        assert math.isclose(r.base_score, sum(map(math.log10, chance)), rel_tol=1e-9)
        m = language_model.M
        exact = sum(
            math.log10((pairs.get((v, w), 0) + m * p) / (count.get(v, 0) + m)) for v, w, p in zip([None, *mine], mine, chance)
        )
        assert abs(r.score - exact) <= language_model.STEP * len(mine)


def test_gains_of_rare_words_in_a_large_corpus_are_whole():
    none, total = np.empty(0, np.int64), 5_000_000_000
    batch = pa.RecordBatch.from_pylist([{"doc_id": 1, "text": "rare word", "held_out": False}])
    train, score = (
        pa.Table.from_batches(language_model.pack_tokens(1, none, held_out, [batch])) for held_out in (False, True)
    )
    trie = language_model.build_trie(none, none, total, 10, train)
    got = language_model.add_up(language_model.look_up(none, none, score, trie)).column("gains")[0].as_py()
    m = language_model.M
    exact = 3 * math.log10(1 + (total + 1.1) / (1.1 * m)) - 2 * math.log10(1 + 1 / m)
    assert abs(got - exact) <= 3 * language_model.STEP


def test_benchmark_passages_are_hit_word_by_word(spark):
    item = "What is the boiling point of sea water at ten bars, exactly?"
    rows = [(1, f"So: {item.upper()} Well."), (2, "what is the boiling point of sea water"), (3, None), (4, "a tiny item, yes")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, "Tiny item"), (9, None), (7, item)], "item_id long, text string")
    got = {r.doc_id: r for r in benchmark_overlap.find_benchmark_passages(documents, benchmark).collect()}
    assert {i: (r.n_words, r.n_hit, r.n_items) for i, r in got.items()} == {1: (14, 12, 1), 2: (8, 0, 0), 3: (0, 0, 0), 4: (4, 2, 1)}
    span = got[1].spans[0]
    assert rows[0][1][span.start : span.end] == item.upper().rstrip("?")
    assert {r.doc_id for r in benchmark_overlap.drop_contaminated(documents, benchmark).collect()} == {2, 3}


def test_quality_rules_adapt_to_the_group(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(words(rng, 80)), "en", "a") for i in range(40)]
    rows += [(100 + i, " ".join(f"{w} |" for w in words(rng, 80)), "en", "tables") for i in range(40)]
    rows += [(200, " ".join(f"{w} |" for w in words(rng, 80)), "en", "a"), (201, "same words again " * 40, "en", "a"), (202, None, None, None)]
    got = {r.doc_id: r for r in quality_rules.rate_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert {i for i, r in got.items() if not r.kept} == {200, 201, 202}
    assert (got[201].n_repeat_words, got[201].n_words) == (120, 120)


def test_pseudonyms_keep_format_and_links():
    key = b"made-up key for this test"
    text = "Card 4111 1111 1111 1111, not 4111 1111 1111 1112; jo.doe@mail.example.org, 10.0.0.7, 2024-02-29."
    new, kinds = pseudonyms.pseudonymised(text, key)
    assert kinds == ["card", "email", "ip", "date"] and "4111 1111 1111 1112" in new
    assert "4111 1111 1111 1111" not in new and pseudonyms.pseudonymised(new, key)[1] == kinds
    assert pseudonyms.pseudonymised(text, key)[0] == new
    assert sorted(pseudonyms.permuted(i, 1000, key, "x") for i in range(1000)) == list(range(1000))


def test_one_address_in_two_spellings_stays_linked():
    # the addresses are made up for this test
    one, other = (pseudonyms.new_email(a, b"made-up key for this test") for a in ("Jo.Doe@Mail.example.org", "jo.doe@mail.example.org"))
    assert one.lower() == other and one[0].isupper() and other != "jo.doe@mail.example.org"


@pytest.mark.parametrize("value, kind", [
    ("07/25/1984", "date"), ("25/07/1984", "date"), ("(743) 555-3824", "local_phone"), ("743.555.3824", "local_phone"),
    ("1-743-555-3824", "local_phone"), ("06 12 34 56 78", "local_phone"), ("(020) 7946 0958", "local_phone"),
    ("+1 743.555.3824", "phone"), ("+33 6 12 34 56 78", "phone"), ("+1 (743) 555-3824", "phone"),
])
def test_common_forms_of_dates_and_phone_numbers_are_replaced(value, kind):
    # all values are made up for this test
    key = b"made-up key for this test"
    for _ in range(20):
        new, kinds = pseudonyms.pseudonymised(f"On {value}, he said.", key)
        assert kinds == [kind] and value not in new
        value = new[3:-10]


def test_empty_tables(spark, scratch):
    empty = spark.createDataFrame([], DOCUMENTS)
    for operator in (
        near_duplicates.group_near_duplicates, line_duplicates.dedup_lines, language_model.score_documents,
        quality_rules.rate_documents, source_mixing.schedule_sources, source_mixing.mix_sources,
        secret_spans.find_secret_spans,
    ):
        assert operator(empty).count() == 0
    token_archive.write_token_archive(empty, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), f"{scratch}/e")
    assert token_archive.read_archive_index(spark, f"{scratch}/e").count() == 0
