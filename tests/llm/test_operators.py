"""Each corpus operator against a brute-force version on small rows, and on odd and empty tables."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from pregao.llm import byte_bpe, decontamination, fixity, language, lines, personal_data, quality, repeats, scoring, simhash
from tests.llm.conftest import LONG


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def rows(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_encoding_equals_tiktoken_and_decodes(spark):
    random.seed(3)
    texts = ["".join(random.choice("aab  \n\t'sé漢🙂 ²Ⅷñ!!.123") for _ in range(random.randint(0, 60))) for _ in range(300)] + [LONG]
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(), special_tokens={})
    for r in byte_bpe.encode_documents(frame(spark, texts)).collect():
        assert r["ids"] == known.encode_ordinary(texts[r["doc_id"]])
        assert bytes(r["decoded"]).decode() == texts[r["doc_id"]]


def test_offsets_of_split_characters(spark):
    found = frame(spark, ["a 漢🙂"]).select(byte_bpe.token_offsets(F.col("text")).alias("o")).first()["o"]
    assert found[0]["begin"] == 0 and found[-1]["end"] == 4


def test_simhash_groups(spark):
    random.seed(4)
    base = [random.getrandbits(64) for _ in range(60)]
    prints = sorted({b ^ (1 << random.randrange(64)) ^ (1 << random.randrange(64)) for b in base for _ in range(6)} | set(base))
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    label = {p: p for p in signed}
    changed = True
    while changed:
        changed = False
        for a in signed:
            for b in signed:
                if label[b] < label[a] and ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
                    label[a], changed = label[b], True
    found = simhash.groups(simhash.links(spark.createDataFrame([(p,) for p in signed], "print long")))
    got = {r["node"]: r["root"] for r in found.collect()}
    assert all(got.get(p, p) == label[p] for p in signed)


def test_fingerprint_is_the_majority_of_shingle_hashes(spark):
    text = "The quick brown fox JUMPS over the lazy dog"
    words = text.lower().encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + 3]), 42) for k in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    got = simhash.near_duplicates(frame(spark, [text, ""])).orderBy("doc_id").collect()
    assert [r["print"] & (2**64 - 1) for r in got] == [expected, 0]


def test_repeated_passages(spark):
    random.seed(5)
    word = lambda: "".join(random.choice("abcé ") for _ in range(random.randint(1, 90)))
    parts = [word() for _ in range(12)]
    texts = ["".join(random.choice(parts) if random.random() < 0.5 else word() for _ in range(9)) for _ in range(40)] + ["a" * 300, "", None]
    raw, size = [(t or "").encode() for t in texts], 40
    seen = Counter(t[k : k + size] for t in raw for k in range(len(t) - size + 1))
    for r in repeats.remove_repeats(frame(spark, texts), size).collect():
        t = raw[r["doc_id"]]
        gone = [any(seen[t[k : k + size]] > 1 for k in range(max(0, j - size + 1), min(j, len(t) - size) + 1)) for j in range(len(t))]
        assert bytes(r["kept"]) == bytes(c for c, g in zip(t, gone) if not g)
        assert (r["n_bytes"], r["n_removed"]) == (len(t), sum(gone))
        assert r["n_spans"] == sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))


def test_lines_one_word_apart(spark):
    line = "one two three four five six seven eight nine ten eleven"
    texts = [line, line.replace("five", "5") + "\nshort line", line + " twelve\nshort  line\nshort lines", line.replace("two", "2").replace("six", "6"), "\n\n"]
    got = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(frame(spark, texts)).collect()}
    assert got == {0: line, 1: "short line", 2: "short lines", 4: "\n\n"}
    assert lines.near("a b c d e f", "a c d e f") and lines.near("a b", "a b") and not lines.near("a b c d e", "c b a d e")


def test_near_lines_of_any_length(spark):
    random.seed(6)
    texts = []
    for size in [5, 7, 9, 10, 11, 14, 15, 19, 20, 30, 60, 106] * 4:
        line = [random.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(size)]
        texts.append(" ".join(line))
        for _ in range(3):
            other = list(line)
            for _ in range(random.randint(1, size // 5 + 1)):
                at = random.randrange(len(other))
                other[at : at + random.randint(0, 1)] = random.choice([[], ["new"], ["x"]])
            texts.append(" ".join(other))

    def apart(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, above = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        return row[-1]

    words = [t.split() for t in texts]
    stay = [k for k, w in enumerate(words) if not any(abs(len(v) - len(w)) <= len(w) // 5 and apart(v, w) <= min(len(v), len(w)) // 5 for v in words[:k])]
    assert [k for k, in rows(lines.first_lines(frame(spark, texts)), "doc_id")] == stay


def test_changed_questions_are_found(spark):
    question = "If Maria buys 12 apples for 3 dollars and then Maria eats 4 of them how many apples are left over"
    bench = spark.createDataFrame([(7, question)], "item_id long, text string")
    texts = [
        "Intro words. " + question + " The end.", question.replace("Maria", "Peter").replace("12", "15"),
        question.replace("Maria", "Peter", 1), "Nothing of the kind is asked here, only that 12 apples and 3 dollars are left over.", None,
    ]
    assert rows(decontamination.find_leaks(frame(spark, texts), bench), "doc_id", "changed") == [(0, False), (1, True), (2, True)]


def test_one_deviating_value_spares_the_other_windows(spark):
    question = "Maria sorts all the small green stones by weight while the others look on and wait until Maria has put every one of them away"
    bench = spark.createDataFrame([(7, question)], "item_id long, text string")
    got = decontamination.find_leaks(frame(spark, [question, question.replace("until Maria", "until Peter")]), bench)
    assert rows(got, "doc_id") == [(0,), (1,)]


def test_questions_of_one_template_are_told_apart(spark):
    asked = "add {} red pens to {} blue pens and count them"
    bench = spark.createDataFrame([(1, asked.format(5, 5)), (2, asked.format(5, 7)), (3, asked.format(8, 9))], "item_id long, text string")
    texts = [asked.format(*v) for v in ((5, 5), (5, 7), (8, 9), (4, 4), (4, 6))]
    got = decontamination.find_leaks(frame(spark, texts), bench)
    assert rows(got, "doc_id", "item_id", "changed") == [(0, 1, False), (1, 2, False), (2, 3, False), (3, 1, True), (4, 2, True)]


def test_personal_data(spark):
    # made up for the test
    text = "é a@b.co_d@e.fr 1.2.3.4 300.1.1.1, 4111 1111-1111 1111, 4111111111111112, +1 (619) 555-0053"
    base = personal_data.personal_spans(frame(spark, [text, None])).orderBy("doc_id").collect()
    assert [text[x["start"] : x["end"]] for x in base[0]["base"]] == ["a@b.co", "_d@e.fr", "1.2.3.4", "4111 1111-1111 1111", "+1 (619) 555-0053"]
    assert {tuple(x) for x in base[0]["base"]} <= {tuple(x) for x in base[0]["spans"]} and base[1]["spans"] == []


def test_long_credentials_are_covered_whole(spark):
    # made up for the test
    text = "token=" + "a1B2" * 100
    found = personal_data.proposals(frame(spark, [text + " end"])).first()["spans"]
    assert [(x["start"], x["end"]) for x in found] == [(0, len(text))]


def test_quality_measures(spark):
    text = "a b c d e a b c d e x $$$\na b\na b\n \n \n"
    r = quality.ledger(frame(spark, [text])).first()
    assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (16, 18, 3, 1, 10)
    assert r["failed"] & quality.bits(("repeated_passages",))
    ablation = {a["rule"]: (a["fails"], a["fails_alone"]) for a in quality.ablations(quality.ledger(frame(spark, [text, "one"])), quality.BASIC).collect()}
    assert ablation == {"few_words": (1, 1), "repeated_passages": (1, 1)}


def test_lattice_sums_all_segmentations():
    table = {b" ": 0.1, b" a": 0.2, b"a": 0.3, b"b": 0.1, b"ab": 0.2, b" ab": 0.0, b" abc": 0.0}
    expected = 0.1 * 0.3 * 0.1 + 0.1 * 0.2 + 0.2 * 0.1
    assert math.isclose(scoring.lattice(b"ab", table), math.log10(expected))
    assert math.isclose(scoring.lattice(b"b" * 5000, {b" ": 0.1, b"b": 0.1}), -5001)


def test_base_scores(spark):
    texts = ["The cat and the dog", "a cat", None]
    docs = frame(spark, texts)
    tokens = [scoring.words(t or "") for t in texts]
    seen = Counter(w for t in tokens[:1] for w in t)
    size = sum(seen.values()) + 0.5 * (len(seen) + 1)
    for r in scoring.score(docs, docs.filter("doc_id = 0")).collect():
        assert math.isclose(r["base_score"], sum(math.log10((seen[w] + 0.5) / size) for w in tokens[r["doc_id"]]))
        assert r["n_known"] == sum(w in seen for w in tokens[r["doc_id"]])


def test_network_gradients():
    rng, network = np.random.default_rng(0), language.Network.start(["a", "b"])
    for name in ("inputs", "recurrent", "output", "bias"):
        setattr(network, name, getattr(network, name).astype(np.float64))
    codes, labels = rng.integers(0, 4, (5, 6)), rng.integers(0, 2, 6)

    def loss():
        found = network.probabilities(network.states(codes)[0].reshape(2 * language.UNITS, -1).astype(np.float64))
        return -np.log(found[np.tile(labels, 5), np.arange(30)]).mean()

    for weight, slope in zip(network.weights(), network.gradients(codes, labels)):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before = weight[at]
        weight[at] = before + 0.01
        up = loss()
        weight[at] = before - 0.01
        assert math.isclose((up - loss()) / 0.02, slope[at], rel_tol=1e-2)
        weight[at] = before


def test_neighbours_do_not_change_a_language():
    network, texts = language.Network.start(["a", "b", "c"]), ["short", "", "é" * 100, "another text " * 30]
    together = language._pooled(network, pa.array(texts))
    for text, found in zip(texts, together):
        assert np.allclose(language._pooled(network, pa.array([text]))[0], found, atol=1e-6)


def test_unlabelled_documents_stay(spark):
    docs = frame(spark, ["Some text.", "123 !", None]).withColumn("lang", F.lit(None).cast("string"))
    assert rows(corpus_pipeline.identify_language(spark, docs, ""), "doc_id") == [(0,)]


def test_held_out_languages(spark, small_dir):
    got = language.document_languages(spark, small_dir).join(spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id").filter("held_out").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in got) >= 0.9 * len(got)


def test_near_lines_that_share_a_passage(spark, monkeypatch):
    monkeypatch.setattr(lines, "TILE", 3)  # so that a few lines fill several tiles
    random.seed(8)
    passage = [f"p{k}" for k in range(20)]
    texts = [" ".join(passage)]
    for k in range(12):
        line = passage + [f"w{k}-{j}" for j in range(15)]
        texts.append(" ".join(line))
        line[random.randrange(35)] = "other"
        texts.append(" ".join(line[2:]))
    random.shuffle(texts)
    stay = [k for k, a in enumerate(texts) if not any(lines.near(a, b) for b in texts[:k])]
    assert len(stay) == 13
    assert [k for k, in rows(lines.first_lines(frame(spark, texts)), "doc_id")] == stay


def test_archive_faults(spark):
    pages = spark.createDataFrame([(k, f"u{k}", f"page {k}" * 50) for k in range(2500)], "page_id long, url string, html string")
    whole = fixity.manifest(pages)
    assert fixity.audit(whole, whole).count() == 0
    damaged = fixity.manifest(pages.filter("page_id <> 1999").replace("page 7" * 50, "page 8" * 50, "html"))
    assert rows(fixity.audit(whole, damaged), "page_id", "fault") == [(7, "changed"), (1999, "missing")]


def test_moved_records_are_intact(spark):
    pages = spark.createDataFrame([(k, f"u{k}", f"page {k}" * 50) for k in range(2500)] + [(None, "u", "a"), (None, "u", "a")], "page_id long, url string, html string")
    longer = F.when(F.col("page_id") == 1300, F.concat("html", F.lit("more"))).otherwise(F.col("html"))
    whole, damaged = fixity.manifest(pages), fixity.manifest(pages.filter("page_id IS NULL OR page_id <> 400").withColumn("html", longer))
    assert rows(fixity.audit(whole, damaged), "page_id", "fault") == [(400, "missing"), (1300, "changed")]
    assert rows(fixity.audit(damaged, whole), "page_id", "fault") == [(400, "extra"), (1300, "changed")]


OPERATORS = {
    "encode": byte_bpe.token_digests, "simhash": simhash.near_duplicates, "repeats": repeats.remove_repeats,
    "personal": personal_data.personal_spans, "quality": quality.ledger, "score": lambda d: scoring.score(d, d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(odd, none, name):
    assert len(OPERATORS[name](odd).collect()) == odd.count()
    assert OPERATORS[name](none).collect() == []


def test_stages_keep_columns_of_odd_tables(spark, odd, none):
    bench = spark.createDataFrame([(1, None), (2, "too short")], "item_id long, text string")
    for stage in (lines.drop_repeated_lines, simhash.drop_near_duplicates, lambda d: decontamination.drop_leaks(d, bench)):
        got = stage(odd)
        assert got.columns == odd.columns and 0 < got.count() <= odd.count()
        assert stage(none).collect() == []


def test_null_texts_have_no_language(odd):
    found = language.predict(odd["text"], language.train(odd))
    got = odd.select(odd["text"], found.alias("p")).collect()
    assert all((r["p"]["lang"] == "und") == (not (r["text"] or "").strip()) for r in got)


def test_digest_of_an_empty_text(spark):
    assert byte_bpe.token_digests(frame(spark, [None])).first()["ids_sha256"] == hashlib.sha256(b"").hexdigest()
