"""Secrets below layers of encoding and compression (all credentials and texts are made up for the tests)."""

import base64
import bz2
import gzip
import lzma
import random
import resource
import time
import zlib
from urllib.parse import quote

from tidewater.llm.secret_spans import PIECE_BYTES, find_secrets

SECRET = "password = hunter2hunter2"


def spans(text: str) -> list[str]:
    return [text[a:b] for _, a, b in find_secrets(text)[1]]


def encoded(data: bytes) -> str:
    return base64.b64encode(data).decode()


def test_a_secret_after_100_mib_of_packed_text_is_found_in_little_memory():
    tool = zlib.compressobj(9, wbits=31)
    packed = b"".join(tool.compress(b"some words and more words\n" * 40_330) for _ in range(100))
    run = encoded(packed + tool.compress(SECRET.encode()) + tool.flush())
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    assert spans(f"see {run} there") == [run]
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 300 * 1024


def test_a_secret_across_two_pieces_is_found():
    for shift in range(0, len(SECRET) + 2, 3):
        content = (b"word " * PIECE_BYTES)[: PIECE_BYTES - shift] + b" " + SECRET.encode() + b" " + b"word " * 1000
        run = encoded(gzip.compress(content))
        assert spans(run) == [run]


def test_packed_parts_longer_than_a_piece_are_opened_in_packed_data():
    noise = random.Random(1).randbytes(3 * PIECE_BYTES)
    inner = bz2.compress(noise + b" " + SECRET.encode())
    for pack in (gzip.compress, bz2.compress, lzma.compress, zlib.compress):
        run = encoded(pack(noise[:100] + inner + b"the end"))
        assert spans(f"{run} x") == [run]


def test_every_place_of_a_repeated_layer_is_reported():
    run = encoded(SECRET.encode())
    assert len(spans(f"{run} and {run}")) == 2


def test_random_nestings_lead_back_to_their_place():
    rng = random.Random(5)
    layers = [
        lambda t: encoded(t.encode()), lambda t: encoded(gzip.compress(t.encode())), lambda t: encoded(bz2.compress(t.encode())),
        lambda t: "".join(f"%{b:02x}" for b in t.encode()), lambda t: "".join(f"\\u{ord(c):04x}" for c in t),
        lambda t: encoded(lzma.compress(t.encode())), quote,
    ]
    for _ in range(60):
        text = f"some words, {SECRET} and more"
        for layer in rng.choices(layers, k=rng.randrange(1, 5)):
            text = layer(text)
        whole = f"Éen {text} fin"
        found = find_secrets(whole)[1]
        assert found and all(4 <= a < b <= 4 + len(text) for _, a, b in found)


def test_time_grows_with_the_length_of_escaped_text():
    def seconds(n: int) -> float:
        text = "%41%42 " * n
        began = time.process_time()
        find_secrets(text)
        return time.process_time() - began

    seconds(1000)
    assert seconds(80_000) < 8 * seconds(20_000) + 0.5
