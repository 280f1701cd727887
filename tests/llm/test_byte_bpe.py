"""Token ids of odd white space and scripts, against an independent encoder."""

import random

import tiktoken

from pregao.llm import byte_bpe


def test_ids_equal_an_independent_encoder():
    tokenizer, known, rng = byte_bpe.load_tokenizer(byte_bpe.rank_path()), {}, random.Random(1)
    other = tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(), special_tokens={})
    letters = "a b.\n\t\r\x0b\x1c\x1f\x85\xa0 ​'sé١٢½漢😀"
    texts = ["", "a" * 5000, *("".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(2000))]
    assert byte_bpe.matches_to_ids(tokenizer, texts, known) == [other.encode_ordinary(t) for t in texts]
