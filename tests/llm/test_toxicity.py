"""Tests for deobfuscation and toxicity scoring. The obfuscated insults are synthetic."""

import cProfile
import itertools
import shutil
import time
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spinledger.llm import queries
from spinledger.llm.corpus import read_table
from spinledger.llm.deobfuscation import fit_deobfuscator, build_lattice
from spinledger.llm.toxicity import fit_toxicity_model
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, stored

LABELS_SCHEMA = "doc_id BIGINT, label INT"
INSULTS = ["idiot", "loser", "stupid"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "L0$3R": "loser",
    "s t u p i d": "stupid",
    "i.d.i.o.t": "idiot",
    "l_o_s_e_r": "loser",
    "idiooooot": "idiot",
    "ssttuuppiidd": "stupid",
    "5-t-u-p-1-d": "stupid",
    "st*pid!": "stupid!",
    "lo\N{ZERO WIDTH SPACE}ser": "loser",
    "i d i o t l o s e r": "idiot loser",
    "\N{CYRILLIC SMALL LETTER DZE}tu\N{GREEK SMALL LETTER RHO}id": "stupid",
}
SUBTLE_OBFUSCATIONS = {
    "iddiiot": "idiot",
    "stuuppid": "stupid",
    "stuupiid": "stupid",
    "loosser": "loser",
    "loserr": "loser",
    "id iot": "idiot",
    "i d iot": "idiot",
    "i di ot": "idiot",
    "st up id": "stupid",
    "stuu  pid": "stupid",
}


@pytest.fixture(scope="module")
def model(spark):
    def make_text(doc_id):
        insults = (
            [INSULTS[doc_id % 3], INSULTS[doc_id % 3 - 1]] if doc_id % 4 == 0 else []
        )
        return " ".join(
            [generate_text(doc_id, 60), *insults, generate_text(-doc_id - 1, 40)]
        )

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(100, 340)]
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (0, None),
        (-3, 0),
    ]
    docs = documents(spark, rows + rows[:5] + EDGE_CASE_ROWS)
    return fit_toxicity_model(docs, spark.createDataFrame(label_rows, LABELS_SCHEMA))


@pytest.mark.parametrize(("disguised", "plain"), OBFUSCATIONS.items())
def test_restores_obfuscated_words(model, disguised, plain):
    assert (
        model.deobfuscator.restore(f"Tuba {disguised}, dina.".encode())
        == f"tuba {plain}, dina."
    )


@pytest.mark.parametrize(("disguised", "plain"), SUBTLE_OBFUSCATIONS.items())
def test_removes_doubled_letters_and_inserted_spaces(model, disguised, plain):
    assert (
        model.deobfuscator.restore(f"Tuba {disguised} dina.".encode())
        == f"tuba {plain} dina."
    )


def test_restores_obfuscations_present_in_training_corpus(spark):
    plain = "to be too good to god in to into"
    rows = [
        (n, f"{generate_text(n)} {plain} {' '.join(INSULTS)} moron") for n in range(100)
    ]
    obfuscations = SUBTLE_OBFUSCATIONS | {"mooroon": "moron"}
    text = ", ".join([plain, *obfuscations])
    deobfuscator = fit_deobfuscator(documents(spark, [*rows, (100, text)]))
    assert deobfuscator.restore(text.encode()) == ", ".join(
        [plain, *obfuscations.values()]
    )


def test_preserves_plain_text_and_numbers(model):
    text = generate_text(7, 2000) + " 10.0.0.1 2024 $5 хорошо νερό"
    assert model.deobfuscator.restore(text.encode()) == text


def test_long_run_of_unknown_words_is_not_merged(spark):
    text = " ".join(map("".join, itertools.permutations("бгджлф")))
    deobfuscator = fit_deobfuscator(
        documents(spark, [(1, generate_text(1, 2000)), (2, text)])
    )
    assert deobfuscator.restore(text.encode()) == text


def test_fully_restores_words_atypical_of_sample_corpus(spark, sample_dir):
    deobfuscator = fit_deobfuscator(read_table(spark, str(sample_dir), "documents"))
    for obfuscated in (
        "w o r t h l e s s",
        "w0r7h1es$",
        "worthlllessssss",
        "w.0.r.t.h.1.3.$.s",
    ):
        assert (
            deobfuscator.restore(f"the {obfuscated} and".encode())
            == "the worthless and"
        )


@pytest.mark.parametrize("rule", "-.*")
def test_long_separator_line_is_processed_within_time_limit(model, rule):
    text = f"ba{rule * 200_000} be"
    start_time = time.process_time()
    assert model.deobfuscator.restore(text.encode()) == text
    assert time.process_time() - start_time < 2


def count_function_calls(func, *args) -> int:
    """Count function calls after a warm-up run, as a machine-independent measure of cost."""
    func(*args)
    with cProfile.Profile() as profile:
        func(*args)
    return sum(entry.callcount for entry in profile.getstats())


def test_unmerged_adjacent_words_are_scored_without_per_pair_calls(spark):
    rows = [(n, f"{generate_text(n)} {'in to ' * 50}") for n in range(20)] + [
        (20, "into into")
    ]
    deobfuscator = fit_deobfuscator(documents(spark, rows))
    text = "in to " * 10_000
    assert deobfuscator.restore(text.encode()) == text
    assert count_function_calls(deobfuscator.restore, text.encode()) < 1000


def test_decoding_avoids_per_path_calls(model):
    segment = "1d10t*" * 100
    assert count_function_calls(model.deobfuscator.decode, segment) < 6 * len(segment)


def test_batch_restore_matches_individual_restore(model):
    texts = [
        "id",
        "iot",
        "",
        "i d",
        "i o t",
        "stu",
        "upid",
        "\N{NO-BREAK SPACE}",
        "id\niot",
        " ",
    ]
    texts = [
        text.encode() for text in [*texts, *OBFUSCATIONS, *SUBTLE_OBFUSCATIONS]
    ] + [b"\xc2", b"\xa0"]
    texts = [*texts, f"{generate_text(1, 2000)} id iot ".encode() * 150, *texts]
    restored = list(model.deobfuscator.restore_all(texts))
    assert restored == [model.deobfuscator.restore(text) for text in texts]
    assert (
        restored[:3] == ["id", "iot", ""]
        and restored[len(texts) // 2].count(" idiot ") == 150
    )


@pytest.mark.parametrize("stretch", ["1d10t", "b-4 d", "l000s3r", "*a|!", "e e e"])
def test_viterbi_matches_brute_force(model, stretch):
    best_scores = {}
    for path in itertools.product(*build_lattice(stretch)):
        state = path_score = 0
        for _, symbol, channel_score in [*path, ("", 0, 0)]:
            state, transition_score = model.deobfuscator.step(state, symbol)
            path_score += transition_score + channel_score
        decoded = "".join(arc[0] for arc in path)
        best_scores[decoded] = max(path_score, best_scores.get(decoded, path_score))
    assert best_scores[model.deobfuscator.decode(stretch)] == pytest.approx(
        max(best_scores.values())
    )


def test_selects_insults_as_features(model):
    assert sorted(model.cues.names) == [f"{insult} " for insult in INSULTS]


def test_keeps_all_features_with_sufficient_evidence(spark):
    prefixes = itertools.product("bcdfghjklmnpq", "aeiouy", "rstvwxz", "aeiou")
    insults = ["".join(prefix) + "lump" for prefix in prefixes]
    toxic_rows = [
        (n, " ".join([*insults[n % 10 :: 10], generate_text(n, 5)])) for n in range(100)
    ]
    clean_rows = [(n, generate_text(n, 600)) for n in range(100, 500)]
    labels_df = spark.createDataFrame(
        [(n, int(n < 100)) for n in range(500)], LABELS_SCHEMA
    )
    features = fit_toxicity_model(
        documents(spark, toxic_rows + clean_rows), labels_df
    ).cues
    assert sorted(name for name in features.names if "lump" in name) == [
        f"{w} " for w in insults
    ]


def test_obfuscated_and_plain_insults_get_same_score(spark, model):
    texts = ["1d10t and l o s e r", "idiot and loser", "and"]
    docs = documents(
        spark, [(n, f"{generate_text(1)} {text}") for n, text in enumerate(texts)]
    )
    obfuscated, plain, clean = docs.select(model.score(), model.restored()).collect()
    assert obfuscated == plain and plain[0] > 0.9 and clean[0] < 0.1


def test_detects_insults_in_very_long_text(spark, model):
    text = " ".join(
        f"{generate_text(seed, 50)} {INSULTS[seed % 3]}" for seed in range(600)
    )
    assert documents(spark, [(1, text)]).select(model.score()).first()[0] > 0.9


def test_edge_case_and_duplicate_rows_score_as_non_toxic(spark, model):
    scores = (
        documents(spark, EDGE_CASE_ROWS * 2 + [(None, "a1" * 20_000)])
        .select(model.score())
        .collect()
    )
    assert len(scores) == 21 and all(0 <= score < 0.1 for (score,) in scores)


def test_empty_training_set_gives_neutral_score(spark):
    model = fit_toxicity_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert documents(spark, [(1, "id1ot")]).select(model.score()).first()[0] == 0.5


def test_accuracy_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = dict(stored(sample_dir, "labels", "doc_id", "toxic"))
    held_out_ids = {doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 5 == 0}
    corrupted_labels = [
        label ^ (doc_id in held_out_ids) for doc_id, label in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "toxic": corrupted_labels}),
        tmp_path / "labels.parquet",
    )
    shutil.copy(sample_dir / "documents.parquet", tmp_path)

    scored = queries.toxicity_scores(spark, str(tmp_path)).filter("held_out").collect()
    is_correct = [
        row.predicted == labels[row.doc_id] for row in scored if row.doc_id in labels
    ]
    assert len(is_correct) == len(held_out_ids) and sum(is_correct) >= 0.96 * len(
        is_correct
    )
