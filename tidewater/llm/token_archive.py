"""Write documents as token ids to a compact archive, and read them back one by one.

Layout of an archive folder, both parts plain Parquet so that any store works and a lost task is
simply repeated:

- `dictionary`: one row with the shared zstandard dictionary, trained on serialised id arrays, and
  its SHA-256;
- `blocks`: rows of consecutive documents. `payload` holds one zstandard frame per document (ids as
  little-endian 16- or 32-bit integers, by `id_bytes`); `doc_ids`, `n_tokens` and `offsets` list where
  each frame begins, so a single short document is read without touching its neighbours. `shard` and
  `block` count up in the order of the documents; `dictionary_sha256` names the dictionary.

Defined results: a null or empty text has the end id alone; equal texts have equal ids; an empty table
gives an archive without blocks; documents without an id come first. Only the named columns are read.
"""

from __future__ import annotations

import hashlib
import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

END_ID = 1
#: The dictionary is trained on so many documents, those with the smallest hash of their id, and so many
#: characters of each. All documents are written whole.
SAMPLE_DOCUMENTS = 500
SAMPLE_CHARS = 20_000
DICTIONARY_BYTES = 112_640
LEVEL = 3
#: Compressed bytes after which a block is closed.
BLOCK_BYTES = 4_000_000
#: Words whose ids a worker remembers; it starts afresh beyond that.
REMEMBERED_WORDS = 300_000
#: New words given to the tokenizer together.
WORDS_AT_ONCE = 10_000

LONGS = pa.list_(pa.int64())
BLOCK_SCHEMA = pa.schema({
    "shard": pa.int32(), "block": pa.int32(), "least_doc_id": pa.int64(), "most_doc_id": pa.int64(),
    "doc_ids": LONGS, "n_tokens": LONGS, "offsets": LONGS,
    "id_bytes": pa.int32(), "dictionary_sha256": pa.string(), "payload": pa.binary(),
})
UNPACKED_SCHEMA = pa.schema({
    "doc_id": pa.int64(), "shard": pa.int32(), "block": pa.int32(), "before": pa.int64(),
    "n_tokens": pa.int64(), "ids_crc32": pa.int64(),
})


class WordEncoder:
    """Encodes batches of texts, asking the tokenizer once for each distinct word.

    Right for tokenizers that ignore white space and ASCII case and never join letters with the marks behind
    them, since the ids of a text are then those of its words in order; a probe text shows whether that
    holds, and whole texts are encoded if not.
    """

    def __init__(self, model: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        self.tokenizer = Tokenizer.from_str(model)
        suffix = json.loads(model)["model"].get("end_of_word_suffix")
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if suffix:
            self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.forget()
        probe = pa.array(["It's a 1st: don't\tsplit... \n(Ünïcode) — words!!, 漢字 x_y. 2024 <|endoftext|>, 's 're"])
        self.by_word = True
        self.by_word = self.encode(probe)[0].tolist() == self.whole(probe.to_pylist())[0].tolist()

    def forget(self) -> None:
        """Start with no words known; the ids of word k are pool[starts[k] : starts[k + 1]]."""
        self.known: dict[str, int] = {}
        self.pool, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, sizes.sum()), sizes

    def words_at_once(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As `whole`, for words of letters alone: encoded as one text, which is cut at the tokens that end words."""
        ids, _ = self.whole([" ".join(words)])
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        return (ids, np.diff(ends, prepend=0)) if len(ends) == len(words) else self.whole(words)

    def learn(self, words: list[str]) -> None:
        letters = [w for w in words if w.isalpha()]
        others = [w for w in words if not w.isalpha()]
        for group, encode in ((letters, self.words_at_once), (others, self.whole)):
            for i in range(0, len(group), WORDS_AT_ONCE):
                part = group[i : i + WORDS_AT_ONCE]
                ids, sizes = encode(part)
                self.known.update(zip(part, range(len(self.known), len(self.known) + len(part))))
                self.pool = np.concatenate([self.pool, ids])
                self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])

    def places(self, words: list[str]) -> np.ndarray:
        """The numbers of distinct words among those known, after learning the new ones."""
        if new := [w for w in words if w not in self.known]:
            if len(self.known) + len(new) > REMEMBERED_WORDS:
                self.forget()
                new = words
            self.learn(new)
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids begin, with the end appended."""
        texts = texts.fill_null("")
        # a special token in capitals is plain text, which lower-casing would hide
        if not self.by_word or pc.any(pc.match_substring_regex(texts, r"<\|[^|\s]*[A-Z]")).as_py():
            ids, sizes = self.whole(texts.to_pylist())
            return ids, np.concatenate([[0], np.cumsum(sizes)])
        spaced = pc.replace_substring_regex(pc.ascii_lower(texts), r"([^\PLİ])([.,;:!?*#$%&]+)(\s|$)", r"\1 \2\3")
        words = pc.ascii_split_whitespace(spaced)
        coded = words.flatten().dictionary_encode()
        place = self.places(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        first = self.starts[place]
        taken = self.starts[place + 1] - first
        ends = np.cumsum(taken)
        starts = np.concatenate([[0], ends])[words.offsets.to_numpy()]
        return self.pool[np.repeat(first - (ends - taken), taken) + np.arange(taken.sum())], starts


@lru_cache(maxsize=1)
def encoder(model: str) -> WordEncoder:
    """One encoder per worker process, so words met in one task are known in the next."""
    return WordEncoder(model)


def shared_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary from the samples; samples too few or too alike to train on are taken as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def pack_documents(
    model: Broadcast, dictionary: Broadcast, id_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Blocks of the documents of one partition, in the order they come."""
    sha = hashlib.sha256(dictionary.value).hexdigest()
    packer = zstandard.ZstdCompressor(LEVEL, dict_data=shared_dictionary(dictionary.value))
    encode = encoder(model.value).encode
    shard, number = TaskContext.get().partitionId(), 0
    frames: list[tuple[int | None, int, bytes]] = []  # document id, tokens, compressed ids

    def block() -> pa.RecordBatch:
        ids, counts, packed = zip(*frames)
        known = [i for i in ids if i is not None]
        row = {
            "shard": shard, "block": number, "least_doc_id": min(known, default=None),
            "most_doc_id": max(known, default=None), "doc_ids": ids, "n_tokens": counts,
            "offsets": [0, *accumulate(map(len, packed))][:-1], "id_bytes": id_bytes,
            "dictionary_sha256": sha, "payload": b"".join(packed),
        }
        return pa.RecordBatch.from_pylist([row], BLOCK_SCHEMA)

    size = 0
    for batch in batches:
        ids, starts = encode(batch.column("text"))
        for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
            tokens = np.append(ids[starts[i] : starts[i + 1]], END_ID).astype(f"<u{id_bytes}")
            frames.append((doc_id, len(tokens), packer.compress(tokens.tobytes())))
            size += len(frames[-1][2])
            if size >= BLOCK_BYTES:
                yield block()
                frames, size, number = [], 0, number + 1
    if frames:
        yield block()
    encoder(model.value).forget()  # the worker may wait long for its next task
    pa.default_memory_pool().release_unused()


def write_token_archive(
    documents: DataFrame, tokenizer_file: str, path: str, order: tuple[str, ...] = ("doc_id",)
) -> None:
    """Encode every document and write the archive to the new folder `path`.

    Documents are laid out by the columns in `order`. Their texts are shuffled once, by ranges of that
    order, so the blocks follow one another and no task sees more than its own range.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        model = spark.sparkContext.broadcast(file.read())
    tokenizer = encoder(model.value)
    id_bytes = 2 if tokenizer.tokenizer.get_vocab_size() <= 2**16 else 4
    drawn = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS).collect()
    sample = documents.where(F.col("doc_id").isin([r.doc_id for r in drawn])).orderBy("doc_id")
    texts = [r.text for r in sample.select("doc_id", F.left("text", F.lit(SAMPLE_CHARS)).alias("text")).collect()]
    ids, starts = tokenizer.encode(pa.array(texts, pa.string()))
    dictionary = train_dictionary([
        np.append(ids[a:b], END_ID).astype(f"<u{id_bytes}").tobytes() for a, b in pairwise(starts)
    ])
    about = [(hashlib.sha256(dictionary).hexdigest(), bytearray(dictionary))]
    spark.createDataFrame(about, "sha256 string, bytes binary").coalesce(1).write.parquet(f"{path}/dictionary")
    laid_out = documents.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    pack = partial(pack_documents, model, spark.sparkContext.broadcast(dictionary), id_bytes)
    laid_out.mapInArrow(pack, from_arrow_schema(BLOCK_SCHEMA)).write.option("compression", "none").parquet(f"{path}/blocks")


def unpack_documents(dictionary: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document of each block, read frame by frame."""
    reader = zstandard.ZstdDecompressor(dict_data=shared_dictionary(dictionary.value))
    for batch in batches:
        for row in batch.to_pylist():
            out, before = [], 0
            ends = [*row["offsets"][1:], len(row["payload"])]
            for doc_id, n, start, end in zip(row["doc_ids"], row["n_tokens"], row["offsets"], ends):
                ids = np.frombuffer(reader.decompress(row["payload"][start:end]), f"<u{row['id_bytes']}")
                out.append({
                    "doc_id": doc_id, "shard": row["shard"], "block": row["block"], "before": before,
                    "n_tokens": len(ids), "ids_crc32": zlib.crc32(ids.astype("<u4").tobytes()),
                })
                before += n
            yield pa.RecordBatch.from_pylist(out, UNPACKED_SCHEMA)


def archive_dictionary(spark: SparkSession, path: str) -> bytes:
    return bytes(spark.read.parquet(f"{path}/dictionary").first().bytes)


def read_archive_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived document: its place in the token stream, its length and its ids' checksum.

    Block starts are sums of the blocks before: first within each shard, then over the shards, of which
    there are as many as files.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)
    sizes = blocks.select("shard", "block", size.alias("tokens"))
    before = (Window.unboundedPreceding, -1)
    in_shard = sizes.withColumn(
        "in_shard", F.sum("tokens").over(Window.partitionBy("shard").orderBy("block").rowsBetween(*before))
    )
    shards = sizes.groupBy("shard").agg(F.sum("tokens").alias("tokens")).select(
        "shard", F.sum("tokens").over(Window.orderBy("shard").rowsBetween(*before)).alias("shards")
    )
    zero = F.lit(0).cast("long")
    starts = in_shard.join(shards, "shard").select(
        "shard", "block", (F.coalesce("in_shard", zero) + F.coalesce("shards", zero)).alias("block_start")
    )
    dictionary = spark.sparkContext.broadcast(archive_dictionary(spark, path))
    documents = blocks.mapInArrow(partial(unpack_documents, dictionary), from_arrow_schema(UNPACKED_SCHEMA))
    return documents.join(starts, ["shard", "block"]).select(
        "doc_id", (F.col("block_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def read_document_ids(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """The ids of one document; only the block that holds it is read, and only its frame unpacked."""
    blocks = spark.read.parquet(f"{path}/blocks").where(
        (F.col("least_doc_id") <= doc_id) & (F.col("most_doc_id") >= doc_id)
    )
    place = F.array_position("doc_ids", F.lit(doc_id).cast("long"))
    frame = F.substring(
        "payload", (F.get("offsets", place - 1) + 1).cast("int"),
        (F.coalesce(F.get("offsets", place), F.octet_length("payload")) - F.get("offsets", place - 1)).cast("int"),
    )
    row = blocks.where(place > 0).select(frame.alias("frame"), "id_bytes").first()
    if row is None:
        return None
    reader = zstandard.ZstdDecompressor(dict_data=shared_dictionary(archive_dictionary(spark, path)))
    return np.frombuffer(reader.decompress(bytes(row.frame)), f"<u{row.id_bytes}").tolist()
