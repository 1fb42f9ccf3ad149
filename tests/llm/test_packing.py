from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from rows import documents, sentence

from tillflow.llm import jobs
from tillflow.llm.packing import OpenWindows, SpacedEncoder, best_fit, pack_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

ODD = [
    "", " ", "  Two  SPACES", "tab\t and \n lines\n\n\n end ", "It's they're WE'LL 'quoted'", "números ÑANDÚ ßtraße 東京 🙂",
    "a1b2 3.14 -- !!! ... ,;", "nul\0byte", "<|endoftext|> in text", "x" * 3000, "end.\nNext line", "naïve¼ ½ ² x y 　z",
    "ΟΔΥΣΣΕΥΣ İstanbul été Å", "unit\x1fseparator \x1c x", "́ mark first", "word, \"quoted\", (in brackets).",
]


def _plain(text: str) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encodes_like_the_tokenizer(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        encoder = SpacedEncoder(f.read())
    rng = random.Random(3)
    for text in ODD + ["".join(rng.choices("abST  \n\t'.,!éÉ1_-", k=40)) for _ in range(500)]:
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_takes_the_tightest_window():
    rng = random.Random(1)
    tree, plain = OpenWindows(20), []
    for step in range(2000):
        if rng.random() < 0.5:
            tree.put(step, room := rng.randint(0, 20))
            plain.append(room)
        else:
            length = rng.randint(1, 20)
            fits = [room for room in plain if room >= length]
            found = tree.take_tightest(length)
            assert (found and found[1]) == (min(fits) if fits else None)
            if found:
                plain.remove(found[1])


def test_best_fit_keeps_every_id_and_wastes_little():
    rng = random.Random(2)
    lengths = [rng.choice([1, 63, 64, 65, 128, rng.randint(1, 300)]) for _ in range(3000)]
    packed = best_fit(lengths, 64)
    pieces = sorted(piece for window in packed for piece in window)
    at = {doc: 0 for doc in range(len(lengths))}
    for doc, start, length in pieces:
        assert start == at[doc]
        at[doc] += length
    assert list(at.values()) == lengths
    assert all(sum(piece[2] for piece in window) <= 64 for window in packed)
    assert len(packed) <= 1.01 * -(-sum(lengths) // 64)


def test_pieces_lead_back_to_every_document(spark):
    rng = random.Random(5)
    texts = ODD + [sentence(rng, rng.randint(1, 400)) for _ in range(60)]
    rows = [(i, t, "a") for i, t in enumerate(texts)] + [(500, None, "a"), (501, texts[-1], "a")]
    packed = pack_documents(documents(spark, rows).repartition(3), TOKENIZER, end_id=1, window=128, group_ids=4000).collect()
    found: dict[int, dict[int, list[int]]] = {}
    for sequence in packed:
        ids, place = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        assert 0 < len(ids) <= 128
        for p in sequence.pieces:
            assert p.place == place
            place += p.length
            found.setdefault(p.key, {})[p.start] = ids[p.place : place]
        assert place == len(ids)
    assert len({s.sequence_id for s in packed}) == len(packed)
    assert {k: sum((v[s] for s in sorted(v)), []) for k, v in found.items()} == {
        i: _plain(t or "") + [1] for i, t, _ in rows
    }


def test_repeated_and_missing_keys_and_no_rows(spark):
    rows = [(None, "no key", "a"), (1, "same", "a"), (1, "same", "a")]
    packed = pack_documents(documents(spark, rows), TOKENIZER, end_id=1).collect()
    assert sorted((p.key or -1, p.length) for s in packed for p in s.pieces) == [(-1, 3), (1, 2), (1, 2)]
    assert pack_documents(documents(spark, []), TOKENIZER, end_id=1).count() == 0


def test_job_gives_each_piece_its_checksum(spark, tmp_dir):
    rng = random.Random(6)
    texts = {i: sentence(rng, 900) for i in range(12)}
    documents(spark, [(i, t, "a") for i, t in texts.items()]).write.parquet(f"{tmp_dir}/documents.parquet")
    rows = jobs.packed_pieces(spark, tmp_dir).collect()
    ids = {i: _plain(t) + [1] for i, t in texts.items()}
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        own = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert (r.doc_tokens, r.ids_crc32) == (len(ids[r.doc_id]), zlib.crc32(own.tobytes()))
