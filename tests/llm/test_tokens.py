"""Token counts, merge replay and packing against the tokenizer libraries."""

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from logloom.llm.merge_replay import encode_documents
from logloom.llm.packing import assign, lower_bound, pack, token_pieces
from logloom.llm.token_counts import token_counts
from logloom.llm.vocabularies import SPLIT_PATTERN, read_ranks, read_text, vocabulary_path

JSON = read_text(vocabulary_path("byte_bpe_50k.json"))


def expected_ids(texts):
    found = Tokenizer.from_str(JSON).encode_batch([text or "" for text in texts], add_special_tokens=False)
    return [encoding.ids for encoding in found]


def test_counts_equal_the_library(docs, texts):
    expected = expected_ids(texts)
    assert {row.doc_id: row.n_tokens for row in token_counts(docs, JSON).collect()} == {
        i: len(ids) for i, ids in enumerate(expected)}


def test_merge_replay_equals_the_library_and_round_trips(docs, texts):
    ranks = read_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in encode_documents(docs, ranks).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert row.decoded == text.encode()


def test_pieces_hold_all_ids_and_fill_sequences_without_gaps(docs, texts):
    expected = expected_ids(texts)
    rows = pack(token_pieces(docs, JSON, 256), 256, shards=2).collect()
    whole, places = {}, {}
    for row in sorted(rows, key=lambda row: (row.doc_id, row.piece)):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == len(whole.setdefault(row.doc_id, [])) and row.length == len(ids)
        assert row.piece == 0 or row.length == 256
        whole[row.doc_id] += ids
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert whole == {i: [*ids, 0] for i, ids in enumerate(expected)}
    for filled in places.values():
        ends = np.cumsum([length for _, length in sorted(filled)])
        assert [offset for offset, _ in sorted(filled)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_packing_finds_fillings_that_best_fit_misses():
    lengths = np.array([4, 4, 2, 3, 3, 2, 2, 10])
    sequence, _ = assign(lengths, 10)
    assert len(set(sequence.tolist())) == lower_bound(np.bincount(lengths, minlength=11), 10) == 3
    assert assign(np.array([], dtype=np.int64), 10)[0].size == 0
