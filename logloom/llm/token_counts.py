"""Token counts of documents without encoding every word again.

A byte-level tokenizer treats each stretch from one single space to the next on its own, so a
text's count is the sum over these pre-tokens. Wider white space, such as a blank line, stays inside
one. The lengths of the corpus's frequent pre-tokens go to every executor in one small table; the
others are encoded once per task and remembered there. Only summaries of the frequent ones are ever
shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.vocabularies import read_text, vocabulary_path
from logloom.sources.tables import read_table

#: Entries of the table of frequent pre-tokens, whatever the size of the corpus.
TABLE_ENTRIES = 50_000
#: Pre-tokens that a task counts before it forgets the rare ones.
CACHE_ENTRIES = 500_000
#: Characters of pre-tokens that a task remembers before it starts over.
CACHE_CHARS = 4_000_000
#: Two white-space characters in a row: only there can a word depend on its neighbours.
WIDE_SPACE = "[\t-\r \x85\xa0  -     　]{2}"

#: A space that surely starts a new word: a single one between other characters.
SINGLE_SPACE = r"(?<=\S) (?=\S)"


def token_counts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id, n_tokens`` for each row of ``docs`` (``doc_id, text``); a null text has none.

    Counts are those of the tokenizers library without added special tokens. Strings of special
    tokens inside a text count as that library reads them by default, as one token.
    """
    table = frequent_lengths(docs, tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        known, size = dict(table), 0
        for batch in batches:
            texts = batch.column("text").to_pylist()
            counts = []
            for begin in range(0, len(texts), 256):
                found, learned = _counted(texts[begin:begin + 256], tokenizer, known)
                counts += found
                size += learned
                if size > CACHE_CHARS:
                    known, size = dict(table), 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long")


def pre_tokens(text: str) -> list[str]:
    """The stretches of a text between single spaces, without these spaces."""
    return re.split(SINGLE_SPACE, text) if re.search(WIDE_SPACE, text) else text.split(" ")


def _counted(texts: list[str | None], tokenizer, known: dict[str, int]) -> tuple[list[int], int]:
    """Token counts of some texts; ``known`` gains the pre-tokens that it lacked, of so many characters."""
    def lengths(pieces: list[str]) -> list[int]:
        return [len(found) for found in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    heads, rests = [], []
    for text in texts:
        head, *rest = pre_tokens(text or "")
        heads.append(head)
        rests.append(rest)
    new = list(set().union(*rests).difference(known))
    known.update(zip(new, lengths([" " + piece for piece in new])))
    counts = [count + sum(map(known.__getitem__, rest)) for count, rest in zip(lengths(heads), rests)]
    return counts, sum(map(len, new))


def frequent_lengths(docs: DataFrame, tokenizer_json: str) -> dict[str, int]:
    """Token lengths of the ``TABLE_ENTRIES`` most frequent pre-tokens of all documents.

    Each task reports only pre-tokens that make up ``1 / TABLE_ENTRIES`` of its own, so at most
    that many rows. What a task forgets to stay small can only make a count cost more time.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = Counter(), 0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                pieces = pre_tokens(text or "")[1:]
                seen.update(pieces)
                total += len(pieces)
            if len(seen) > CACHE_ENTRIES:
                seen = Counter({piece: n for piece, n in seen.items() if n * TABLE_ENTRIES >= total})
        often = {piece: n for piece, n in seen.items() if n * TABLE_ENTRIES >= total}
        yield pa.RecordBatch.from_pydict({"piece": pa.array(often.keys(), pa.string()),
                                          "n": pa.array(often.values(), pa.int64())})

    from tokenizers import Tokenizer

    rows = (docs.select("text").mapInArrow(tally, "piece string, n long")
            .groupBy("piece").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "piece").limit(TABLE_ENTRIES).collect())
    pieces = [row.piece for row in rows]
    found = Tokenizer.from_str(tokenizer_json).encode_batch_fast(
        [" " + piece for piece in pieces], add_special_tokens=False)
    return dict(zip(pieces, map(len, found)))


def document_token_counts(spark: SparkSession, tables_dir: str,
                          vocabulary: str | None = None) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it exceeds 512 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    path = vocabulary or vocabulary_path("byte_bpe_50k.json")
    sized = docs.select(F.struct("doc_id", F.coalesce(F.octet_length("text"), F.lit(0))
                                 .cast("long").alias("n_bytes")).alias("doc_id"), "text")
    return (token_counts(sized, read_text(path))
            .select("doc_id.doc_id", "doc_id.n_bytes", "n_tokens",
                    (F.col("n_tokens") > 512).alias("over_limit")))
