"""Token ids in flat binary files for training jobs to map into memory.

A dataset is a folder of shards in ascending ``doc_id`` order.  Each shard
has three little-endian files: ``.ids`` (unsigned 16- or 32-bit token ids,
nothing between documents), ``.offsets`` (unsigned 64-bit: where each
document starts in the whole dataset, then where the last one ends) and
``.docs`` (signed 64-bit document ids).  ``index.json`` lists the shards.

Tasks write ids with offsets local to their shard unknown to each other; a
prefix sum over the shards' sizes gives each shard its base, which a second
small pass adds.  Every attempt of a task writes files of its own name, and
the index names those of the successful attempts only.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from pitwall.llm.token_counts import library_tokenizer
from pitwall.llm.word_table import WordIds, split_at_spaces, sum_by_text, text_slices

#: Stands for a null document id in ``.docs`` files.
NULL_ID = np.iinfo(np.int64).min
READ_DOCUMENTS = 20_000


class WordwiseEncoder:
    """Encodes whole texts for vocabularies that drop white space."""

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = library_tokenizer(tokenizer_file)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.table = WordIds(self._encode)
        if self._encode(["Ab c"])[1].tolist() != self._encode(["ab", " c "])[1].tolist():
            raise ValueError(f"{tokenizer_file}: a lower-case vocabulary without white space is needed")

    def _encode(self, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return words, np.fromiter((i for ids in found for i in ids), np.int64), np.array(list(map(len, found)), np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each text."""
        texts = pc.replace_substring(texts, "\n", " ")
        if not pc.any(pc.match_substring(texts, "<|")).as_py():
            # Without special strings, case and a cut between a letter and a
            # sign make no difference, and fewer distinct words remain.
            texts = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([.,;:!?|%&$#*])", r"\1 \2")
        words, per_text = split_at_spaces(texts, r"^\b\B", str.split)
        ids, sizes = self.table.of(words)
        return ids, sum_by_text(sizes, per_text)


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> WordwiseEncoder:
    return WordwiseEncoder(tokenizer_file)


def _write(path: str, name: str, *arrays: np.ndarray) -> None:
    store, folder = fs.FileSystem.from_uri(path)
    with store.open_output_stream(f"{folder}/{name}") as out:
        for a in arrays:
            out.write(a.tobytes())


def _map(path: str, name: str, dtype: str) -> np.ndarray:
    """A file as an array: mapped into memory where the folder is mounted."""
    store, folder = fs.FileSystem.from_uri(path)
    file = f"{folder}/{name}"
    source = pa.memory_map(file) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(file)
    return np.frombuffer(source.read_buffer(source.size()), dtype)


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, path: str) -> dict:
    """Encode every whole text, append ``end_id`` to each, and write a dataset.

    ``path`` is a new folder that all executors share.  Returns the index.
    A null text counts as empty and has the end id alone; repeated rows are
    written as often as they occur; null ids come first.  An empty table
    gives an index without shards.  Other columns are not read.
    """
    store, folder = fs.FileSystem.from_uri(path)
    store.create_dir(folder, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        shard = TaskContext.get().partitionId()
        name = f"{shard:06d}-{uuid.uuid4().hex[:12]}"
        out = None
        doc_ids, sizes = [np.empty(0, "<i8")], [np.empty(0, np.int64)]
        for part in (p for b in batches for p in text_slices(b)):
            if out is None:
                store, folder = fs.FileSystem.from_uri(path)
                out = store.open_output_stream(f"{folder}/{name}.ids")
            ids, counts = encoder.encode(part.column("text"))
            out.write(np.insert(ids, np.cumsum(counts), end_id).astype(encoder.dtype).tobytes())
            doc_ids.append(pc.fill_null(part.column("doc_id"), int(NULL_ID)).to_numpy())
            sizes.append(counts + 1)
        if out is not None:
            out.close()
            ends = np.cumsum(np.concatenate(sizes))
            _write(path, f"{name}.docs", np.concatenate(doc_ids))
            _write(path, f"{name}.local", ends.astype("<u8"))
            row = {"shard": shard, "name": name, "n_docs": len(ends), "n_tokens": int(ends[-1]), "dtype": encoder.dtype.str}
            yield pa.RecordBatch.from_pylist([row])

    ordered = (
        docs.selectExpr("cast(doc_id as bigint) doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    written = ordered.mapInArrow(write, "shard bigint, name string, n_docs bigint, n_tokens bigint, dtype string")
    shards = [r.asDict() for r in sorted(written.collect())]
    for s, base in zip(shards, accumulate([s["n_tokens"] for s in shards], initial=0), strict=False):
        s["base"] = base

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in batch.to_pylist():
                local = _map(path, f"{s['name']}.local", "<u8")
                _write(path, f"{s['name']}.offsets", np.array([s["base"]], "<u8"), local + np.uint64(s["base"]))
            yield batch.select(["name"])

    if shards:
        _shard_rows(docs.sparkSession, shards).mapInArrow(place, "name string").collect()
    index = {"dtype": shards[0]["dtype"] if shards else None, "shards": shards}
    with store.open_output_stream(f"{folder}/index.json") as out:
        out.write(json.dumps(index).encode())
    return index


def _shard_rows(spark: SparkSession, shards: list[dict]) -> DataFrame:
    rows = [(s["name"], s["base"], s["dtype"]) for s in shards]
    return spark.createDataFrame(rows, "name string, base bigint, dtype string").repartition(max(1, len(rows)))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a dataset: ``doc_id``, ``start`` and ``token_ids``.

    ``start`` is the number of ids of all documents before it; ``token_ids``
    are little-endian unsigned 32-bit integers.
    """
    store, folder = fs.FileSystem.from_uri(path)
    with store.open_input_stream(f"{folder}/index.json") as source:
        shards = json.loads(source.read())["shards"]
    schema = "doc_id bigint, start bigint, token_ids binary"
    if not shards:
        return spark.createDataFrame([], schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in (s for b in batches for s in b.to_pylist()):
            ids, docs = _map(path, f"{s['name']}.ids", s["dtype"]), _map(path, f"{s['name']}.docs", "<i8")
            offsets = _map(path, f"{s['name']}.offsets", "<u8").astype(np.int64)
            for k in range(0, len(docs), READ_DOCUMENTS):
                doc_ids, at = docs[k : k + READ_DOCUMENTS], offsets[k : k + READ_DOCUMENTS + 1]
                local = at - s["base"]
                packed = [ids[a:b].astype("<u4").tobytes() for a, b in zip(local[:-1], local[1:], strict=True)]
                columns = [pa.array(doc_ids, mask=doc_ids == NULL_ID), pa.array(at[:-1]), pa.array(packed, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "token_ids"])

    return _shard_rows(spark, shards).mapInArrow(read, schema)
