"""Token ids in flat binary files with 64-bit document offsets.

A corpus is a folder of shards in ascending ``doc_id`` order. Each shard has
three flat little-endian files that can be memory-mapped:

* ``<shard>.ids``: token ids, unsigned 16-bit when the vocabulary fits, else
  32-bit; every document ends with the end id;
* ``<shard>.offsets``: unsigned 64-bit, where each document starts in the ids,
  and last the length of the shard;
* ``<shard>.docs``: signed 64-bit document ids.

A small Parquet table ``shards`` lists them with ``base``, the number of ids in
all shards before: a prefix sum over shards, so no task sees another's ids.
"""

from __future__ import annotations

import functools
import json
import re
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.common import WordCache, byte_letters, documents, in_python, slices, tokenizer_file
from quire.session import new_output_location

#: Stands for a null doc_id in the ``.docs`` file.
NO_ID = np.iinfo(np.int64).min
#: A space with no other space beside it. A byte-level vocabulary joins a space
#: to the word after it, so a text may be cut before each of these.
LONE_SPACE = re.compile(r"(?<! ) (?! )")
#: How the byte-level pre-tokenizer of the tokenizers library cuts a text.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SHARDS = "first_id long, file string, n_docs long, n_tokens long"


class TextEncoder:
    """Encodes texts with the tokenizers library, each distinct word once."""

    def __init__(self, tokenizer_json: bytes, dtype: str):
        from tokenizers import Tokenizer

        library = Tokenizer.from_str(tokenizer_json.decode())
        self.model, self.dtype, self.letters = library.model, dtype, byte_letters()
        self.special = {t.content: np.array([i], dtype).tobytes()
                        for i, t in library.get_added_tokens_decoder().items()}
        self.cuts = regex.compile("|".join(["(?!)", *map(regex.escape, self.special)]))
        self.words = WordCache(self.encode_word, 300_000)
        self.first = WordCache(self.encode_piece, 100_000)
        self.later = WordCache(lambda piece: self.encode_piece(" " + piece))

    def encode_word(self, word: str) -> bytes:
        letters = word.encode("utf-8", "replace").decode("latin-1").translate(self.letters)
        return np.array([token.id for token in self.model.tokenize(letters)], self.dtype).tobytes()

    def encode_piece(self, piece: str) -> bytes:
        """Ids of a part of a text that no word crosses."""
        found, start = b"", 0
        for cut in self.cuts.finditer(piece):
            found += b"".join(map(self.words.__getitem__, WORDS.findall(piece[start:cut.start()])))
            found, start = found + self.special[cut[0]], cut.end()
        return found + b"".join(map(self.words.__getitem__, WORDS.findall(piece[start:])))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as the bytes of an array."""
        first, *later = LONE_SPACE.split(text) if "  " in text else text.split(" ")
        return self.first[first] + b"".join(map(self.later.__getitem__, later))


@functools.lru_cache(maxsize=2)
def text_encoder(tokenizer_json: bytes, dtype: str) -> TextEncoder:
    return TextEncoder(tokenizer_json, dtype)


def id_type(tokenizer_json: bytes, end_id: int) -> str:
    """Smallest of the two unsigned types that holds every id."""
    spec = json.loads(tokenizer_json)
    top = max([end_id, *spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"])])
    return "<u2" if top < 1 << 16 else "<u4"


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: bytes, end_id: int = 0) -> DataFrame:
    """Encode ``docs(doc_id, text)`` into a new token-file corpus in ``folder``.

    Returns the table of shards. A null text counts as empty and is one end
    id. Rows with equal ``doc_id`` stand together, ordered by text; null ids
    come first. An empty table gives a corpus without shards. Other columns
    are ignored. A task that runs twice writes files of another name; the table
    lists those of the attempt that succeeded.
    """
    dtype = id_type(tokenizer_json, end_id)

    def write(batches):
        encoder, end = text_encoder(tokenizer_json, dtype), np.array([end_id], dtype).tobytes()
        fs, root = pafs.FileSystem.from_uri(folder)
        name, ids, lengths, files = f"part-{uuid.uuid4().hex}", [], [], None
        for batch in slices(batches):
            if files is None:
                files = fs.open_output_stream(f"{root}/{name}.ids")
            ids += [NO_ID if i is None else i for i in batch.column(0).to_pylist()]
            for tokens in (encoder.encode(text or "") for text in batch.column(1).to_pylist()):
                lengths.append(len(tokens) // len(end) + 1)
                files.write(tokens + end)
        if files is None:
            return
        files.close()
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("<u8")
        for kind, values in (("offsets", offsets), ("docs", np.array(ids, "<i8"))):
            with fs.open_output_stream(f"{root}/{name}.{kind}") as f:
                f.write(values.tobytes())
        yield pa.RecordBatch.from_pylist([{"first_id": ids[0], "file": name, "n_docs": len(ids),
                                           "n_tokens": int(offsets[-1])}])

    spark = docs.sparkSession
    if "://" not in folder and not folder.startswith("file:"):
        folder = "file://" + folder
    fs, root = pafs.FileSystem.from_uri(folder)
    fs.create_dir(root)
    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    (in_python(ordered, write, SHARDS).write.parquet(f"{folder}/written"))
    # One row a shard: a shard holds a whole partition of documents.
    order = Window.orderBy("first_id", "file")
    base = F.coalesce(F.sum("n_tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    (spark.read.schema(SHARDS).parquet(f"{folder}/written")
     .withColumn("base", base).withColumn("id_type", F.lit(dtype)).write.parquet(f"{folder}/shards"))
    return spark.read.parquet(f"{folder}/shards")


def map_file(fs, path: str):
    """A memory map of a local file; elsewhere a file that is read by ranges."""
    return pa.memory_map(path) if isinstance(fs, pafs.LocalFileSystem) else fs.open_input_file(path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a corpus: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before; ``ids_crc32`` is the
    CRC-32 of the document's ids as little-endian unsigned 32-bit integers.
    """
    if "://" not in folder and not folder.startswith("file:"):
        folder = "file://" + folder

    def read(batches):
        fs, root = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for shard in batch.to_pylist():
                name = f"{root}/{shard['file']}"
                with map_file(fs, name + ".offsets") as f:
                    offsets = np.frombuffer(f.read(), "<u8").astype(np.int64)
                with map_file(fs, name + ".docs") as f:
                    ids = np.frombuffer(f.read(), "<i8")
                width = np.dtype(shard["id_type"]).itemsize
                sums = []
                with map_file(fs, name + ".ids") as f:
                    for length in np.diff(offsets).tolist():
                        tokens = np.frombuffer(f.read_buffer(length * width), shard["id_type"])
                        sums.append(zlib.crc32(tokens.astype("<u4").tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=ids == NO_ID), pa.array(offsets[:-1] + shard["base"]),
                     pa.array(np.diff(offsets)), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    shards = spark.read.parquet(f"{folder}/shards")
    # One task a shard: they are as large as the partitions that wrote them.
    return in_python(shards.repartition(max(1, shards.count())), read,
                     "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files in a new shared folder and read them back."""
    folder = new_output_location(spark, "token-files")
    write_token_files(documents(spark, sf_dir), folder, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, folder if "://" in folder or folder.startswith("file:") else "file://" + folder)
