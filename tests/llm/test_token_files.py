from __future__ import annotations

import os
import random

import numpy as np
import pytest
from rows import documents, sentence

from tillflow.llm.token_files import Encoder, read_token_files, write_token_files

ODD = [
    "", " ", "  two  spaces", "tab\t and \n lines\n\n\n end ", "it's they're we'll 'quoted'", "números ñandú ßtraße 東京 🙂",
    "a1b2 3.14 -- !!! ... ,;", "nul\0byte", " \n x", "<|endoftext|> in text", "x" * 3000, "end.\nNext line", "naïve¼ ½ ² x\u00a0y \u3000z",
]


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _plain(name: str, text: str) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(_file(name)).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encodes_like_the_tokenizer(name):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choices("ab  \n\t'.,!é1_-", k=40)) for _ in range(300)]
    with open(_file(name), encoding="utf-8") as f:
        found = Encoder(f.read()).encode(texts)
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, "<u2").tolist() == _plain(name, text), repr(text)


def test_round_trip_in_key_order(spark, tmp_dir):
    rng = random.Random(5)
    texts = {i: t for i, t in enumerate(ODD + [sentence(rng, 50) for _ in range(40)])}
    rows = [(i, t, "a") for i, t in texts.items()] + [(7, ODD[7], "a"), (100, None, "a"), (None, "no key", "a")]
    rng.shuffle(rows)
    write_token_files(documents(spark, rows), f"{tmp_dir}/out", _file("byte_bpe_50k.json"), end_id=2)
    found = sorted(read_token_files(spark, f"{tmp_dir}/out").collect(), key=lambda r: r.start)
    assert [r.key for r in found] == sorted((r[0] for r in rows), key=lambda k: (k is not None, k))
    at = 0
    for r in found:
        text = "no key" if r.key is None else texts.get(r.key, "")
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.start, r.n_ids, ids) == (at, len(ids), _plain("byte_bpe_50k.json", text) + [2])
        at += len(ids)


def test_empty_table(spark, tmp_dir):
    write_token_files(documents(spark, []), f"{tmp_dir}/none", _file("byte_bpe_50k.json"), end_id=2)
    assert read_token_files(spark, f"{tmp_dir}/none").count() == 0
