"""Byte-level BPE encoding and decoding with the ``tokenizers`` library.

A rank file lists byte strings with their ids. Byte-level BPE spells every byte
as one printable character; this module builds that spelling, derives the merges
that the ranks imply, and encodes Arrow batches of texts. Decoding reverses the
spelling to bytes, so a character whose bytes are spread over several tokens
comes back whole.
"""

from __future__ import annotations

import base64
import functools
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm.corpus import documents, text_bytes

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: How a text is split before merging: each match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of one text whose offsets are found at a time.
PIECE = 200_000
#: Distinct matches whose ids a task remembers.
KEPT_MATCHES = 200_000


def rank_path(path: str | None = None) -> str:
    """``path``, or the default rank file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Byte strings of the vocabulary with their ids, which are also their merge order."""
    with open(rank_path(path), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself if visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


def vocabulary(path: str | None = None) -> dict[str, int]:
    """Tokens as they are spelled in printable characters, with their ids."""
    spell = byte_characters()
    return {"".join([spell[b] for b in token]): rank for token, rank in read_ranks(path).items()}


@functools.lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """A tokenizer that merges as the rank file says; made once per worker process."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    ranks, spell = read_ranks(path), byte_characters()
    word = lambda token: "".join([spell[b] for b in token])
    merges = [
        (word(token[:k]), word(token[k:]))
        for token in sorted(ranks, key=ranks.get)
        for k in range(1, len(token))
        if token[:k] in ranks and token[k:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(vocab={word(t): r for t, r in ranks.items()}, merges=merges))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT_PATTERN), behavior="isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
    ])
    return tokenizer


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """Cut a long text where no match of the split pattern can cross.

    Matches hold white space only at their start, so a visible character
    followed by white space always ends one. A text without such a place
    stays whole.
    """
    begin = 0
    while len(text) - begin > size:
        cut = begin + size
        while cut < len(text) and not (text[cut].isspace() and not text[cut - 1].isspace()):
            cut += 1
        yield text[begin:cut]
        begin = cut
    if begin < len(text) or not text:
        yield text[begin:]


def matches_to_ids(tokenizer, texts: list[str], known: dict[str, bytes]) -> list[list[int]]:
    """Token ids of each text; every distinct match of the split pattern is encoded once.

    ``known`` keeps the ids of matches from call to call, four bytes each, and
    starts anew when it holds ``KEPT_MATCHES``, so that memory stays bounded.
    """
    if len(known) > KEPT_MATCHES:
        known.clear()
    split = [regex.findall(SPLIT_PATTERN, t) for t in texts]
    new = list(set().union(*split).difference(known))
    for at in range(0, len(new), 1000):
        some = new[at : at + 1000]
        known.update(zip(some, [array("i", e.ids).tobytes() for e in tokenizer.encode_batch_fast(some, add_special_tokens=False)]))
    return [array("i", b"".join(map(known.__getitem__, matches))).tolist() for matches in split]


def encode(text: Column, path: str | None = None) -> Column:
    """Token ids of a text as ``array<int>``; null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer, known = load_tokenizer(rank_path(path)), {}
        for texts in batches:
            found = []
            for at in range(0, len(texts), 64):
                rows = matches_to_ids(tokenizer, [t or "" for t in texts.slice(at, 64).to_pylist()], known)
                found.append(pa.array(rows, pa.list_(pa.int32())))
            yield pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))

    return ids(text)


def token_offsets(text: Column, path: str | None = None) -> Column:
    """Begin and end of each token in characters of the text, end exclusive.

    A token that holds only part of a character's bytes spans that whole
    character, so neighbours may name the same one.
    """

    @F.arrow_udf("array<struct<begin:int,end:int>>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(rank_path(path))
        kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
        for texts in batches:
            rows = []
            for text in texts.to_pylist():
                at, row = 0, []
                for piece in pieces(text or ""):
                    found = tokenizer.encode(piece, add_special_tokens=False).offsets
                    row += [{"begin": at + a, "end": at + b} for a, b in found]
                    at += len(piece)
                rows.append(row)
            yield pa.array(rows, kind)

    return spans(text)


def decode(ids: Column, path: str | None = None) -> Column:
    """The bytes that token ids stand for; ids outside the vocabulary raise an error."""

    @F.arrow_udf("binary")
    def joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks = read_ranks(path)
        table: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            table[i] = token
        tokens = pa.array(table, pa.large_binary())
        del ranks, table
        for rows in batches:
            rows = rows.fill_null([]) if rows.null_count else rows
            found = tokens.take(rows.flatten())
            if found.null_count:
                raise ValueError("token ids outside the vocabulary")
            # tokens lie one after another, so a text is the bytes between its first and last
            raw, ends = text_bytes(found)
            cuts = ends[np.r_[0, rows.value_lengths().to_numpy(zero_copy_only=False).cumsum()]]
            yield pa.array([raw[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())

    return joined(ids)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id``, the token ``ids`` of the whole text and the ``decoded`` bytes they give back."""
    ids = docs.select("doc_id", encode(F.col("text"), path).alias("ids"))
    return ids.select("doc_id", "ids", decode(F.col("ids"), path).alias("decoded"))


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the decoded bytes."""
    return encode_documents(docs, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document: token count and digests of ids and text."""
    return token_digests(documents(spark, tables_dir))
