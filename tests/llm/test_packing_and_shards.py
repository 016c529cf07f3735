import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerspark.llm.packing import pack, word_ids
from ledgerspark.llm.shards import assign_shards, permuted

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def whole(text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("text", [
    "", " ", "  two  spaces ", "a\n b \n\n c", "don't they'll 'quote'", "5,000.00 ok!!! (x) --", "a  b", "x\x1cy !\x1c!",
    "\0 \0", "é, ñ. 漢字 ١٢٣!", "\nFirst.\nSecond", "tab\t x", "<|endoftext|> is text", "a<|endoftext|>b <|endoftext|", "x |endoftext|> <|"])
def test_ids_by_word_equal_ids_of_the_whole_text(text):
    assert np.frombuffer(word_ids(TOKENIZER).of(text), np.uint32).tolist() == whole(text)


def test_pieces_rebuild_every_document(odd_docs, odd_rows):
    rows = pack(odd_docs, TOKENIZER).collect()
    tokens, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        tokens[r.doc_id].append((r.start, np.frombuffer(r.ids, np.uint32).tolist()))
    for doc_id, text in odd_rows:
        if doc_id is not None and doc_id != 25:  # ids of one row only
            assert sum((ids for _, ids in sorted(tokens[doc_id])), []) == whole(text) + [1]
    assert sum(r.length for r in rows) == sum(len(whole(t)) + 1 for _, t in odd_rows)
    padding = 0
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
        padding += 0 if end & (end - 1) == 0 else 2048 - end
    assert padding < 0.02 * sum(r.length for r in rows)


def test_packing_nothing(no_docs):
    assert pack(no_docs, TOKENIZER).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64, 1000])
def test_permutation_reaches_every_number_once(size):
    assert sorted(permuted(np.arange(size), size, 3)) == list(range(size))


def test_shards_are_equal_gapless_and_reproducible(odd_docs, odd_rows):
    docs = odd_docs.select("doc_id", "text")
    placed = [assign_shards(df, ["doc_id", "text"], 4).collect() for df in (docs, docs.repartition(7))]
    assert Counter(map(tuple, placed[0])) == Counter(map(tuple, placed[1]))
    slots = defaultdict(list)
    for r in placed[0]:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(s) for s in slots.values()]
    assert sum(sizes) == len(odd_rows) and max(sizes) - min(sizes) <= 1


def test_sharding_nothing(no_docs):
    assert assign_shards(no_docs.select("doc_id"), ["doc_id"], 4).count() == 0
