"""Word and token rules on random texts of many scripts. All texts are made up for the tests."""

import os
import random
import re

import pyarrow as pa
from tokenizers import Tokenizer

from tidewater.llm import benchmark_overlap
from tidewater.llm.token_archive import WordEncoder

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_benchmark_passages_match_all_windows(spark):
    rng = random.Random(6)
    vocabulary = ["à", "выхода", "х", "Å", "порта", "海水", "sea", "La", "va", "…", "x1"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", " ", "-"]) for _ in range(n))

    items = [text(rng.choice([2, 5, 10, 13])) for _ in range(30)] + ["il va à la mer", "до выхода из порта", "", "?!"]
    texts = ["".join(text(rng.randrange(8)) + rng.choice(items) + " " for _ in range(rng.randrange(6))) for _ in range(150)]
    got = benchmark_overlap.find_benchmark_passages(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"),
    ).collect()
    assert len(got) == len(texts)

    def words(value):
        return WORD.findall("".join(c.lower() if c.isascii() else c for c in value))

    for row in got:
        document = words(texts[row.doc_id])
        hit, found = set(), set()
        for item_id, item in enumerate(items):
            w = words(item)
            size = min(10, len(w))
            windows = [w[i : i + size] for i in range(len(w) - size + 1)] if w else []
            for start in range(len(document) - size + 1):
                if document[start : start + size] in windows:
                    hit |= set(range(start, start + size))
                    found.add(item_id)
        assert (row.n_words, row.n_hit, row.n_items) == (len(document), len(hit), len(found)), texts[row.doc_id]


def test_words_have_the_ids_of_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        model = file.read()
    encoder, tokenizer = WordEncoder(model), Tokenizer.from_str(model)
    assert encoder.by_word
    rng = random.Random(5)
    pieces = ["İ", "İstanbul", ".", ",", "!", " ", " ", "\n", "é", "é", "don't", "漢字", " ", "<|endoftext|>", "2024", "ß", "Straße", "x_y", "…", "#", "​"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(12))) for _ in range(3000)]
    ids, starts = encoder.encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[starts[i] : starts[i + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
    capitals = "So <|ENDOFTEXT|> is text."
    assert encoder.encode(pa.array([capitals]))[0].tolist() == tokenizer.encode(capitals, add_special_tokens=False).ids
