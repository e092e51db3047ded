"""Word by word encoding against the tokenizer itself, on random texts made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from usagelens.llm import token_records

WORDS = ["a", "foo", "Bar", "'s", "é", "日本", "12", "...", "-", " ", "\x0b", "​", "Ġ", "Ċ", "</s>", "<|endoftext|>"]
USUAL = [" ", " ", " ", "\n", "\n\n", ""]
ODD = ["  ", "\t", "\n\n\n", " \n", "\r\n"]


@pytest.mark.parametrize("plain", [False, True])
def test_words_give_the_ids_of_the_whole_text(monkeypatch, plain):
    for limit, value in (("CACHED_WORDS", 50), ("JOINED_WORDS", 3), ("CHUNK", 10)):
        monkeypatch.setattr(token_records, limit, value)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()
    whole = Tokenizer.from_str(tokenizer_json)
    whole.encode_special_tokens = plain
    encoder = token_records.Encoder(tokenizer_json, plain)
    rng = random.Random(1)
    for n in range(5000):
        gaps = USUAL + ODD * (n % 3 == 0)
        text = "".join(rng.choice(WORDS) + rng.choice(gaps) for _ in range(rng.randint(0, 12)))
        text = rng.choice(["", " "]) + (text.strip() if n % 2 else text)
        found = np.frombuffer(encoder.encode(text), encoder.dtype).tolist()
        assert found == whole.encode(text, add_special_tokens=False).ids, text
