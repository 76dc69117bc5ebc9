"""Ids put together from remembered words are those of the whole text."""

import os
from array import array

import numpy as np
import pyarrow as pa
import pytest

from gridflow.llm.token_ids import TextEncoder, read_tokenizer

# invented texts: contractions, punctuation, accents, spaces and names of special tokens
TEXTS = [
    "",
    " lead trail ",
    "a's b it's, he'll. a.'s b.'t don't! s t re 've",
    "a. b.. c!? d@x e-f g_h i) ( j a`b c~ d{ e} f| g^ h[ ",
    "end.\n next\nline é Été, straße. ÀÖ× ÷ø ÿ; éa ñandú??",
    "<|endoftext|> <|endoftext|>x a<|endoftext|>",
    "two  spaces   three İstanbul 東京 12 3a a3",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_the_whole_text(name):
    code = TextEncoder(read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name)))
    assert code.plain
    want = [array("I", [*code.tokenizer.encode(t, add_special_tokens=False).ids, 7]).tobytes() for t in TEXTS]
    assert code.encode(TEXTS, 7) == want
    assert code.encode(TEXTS[::-1], 7) == want[::-1]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_a_part_of_a_column_gives_the_ids_of_its_texts(name):
    code = TextEncoder(read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name)))
    # invented texts: wide spaces beside plain ones, and an unbroken run of letters
    texts = ["left out", None, "a \u2003b \xa0c\u3000 d", "one\n\ntwo \nthree\nfour", " x", "", "y " + "long" * 40, *TEXTS, "left out too"]
    ids, sizes = code.encode_column(pa.array(texts, pa.string()).slice(1, len(texts) - 2), 7)
    want = [[*code.tokenizer.encode(t or "", add_special_tokens=False).ids, 7] for t in texts[1:-1]]
    assert sizes.tolist() == [len(x) for x in want]
    assert ids.tolist() == np.concatenate(want).tolist()
    assert max(map(len, code.known)) <= code.LONGEST


def test_a_word_is_learned_once_whatever_follows_it():
    code = TextEncoder(read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    code.encode(["a tower, tower. tower! tower"], 7)
    assert list(code.stems) == ["a", "Ġtower"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_punctuation_is_remembered_apart_from_words(name):
    code = TextEncoder(read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name)))
    code.encode(["a tower, señor, tower. señor.\ntower"], 7)
    assert {",", ".", " señor"} <= set(code.known)
    assert not any(len(piece) > 1 and piece[-1] in ",." for piece in code.known)
