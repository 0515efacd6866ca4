"""Test that every operator and stage handles a full 25 MB synthetic text within worker memory."""

import mmap
import random
import threading
from pathlib import Path

import pytest
from pyspark import AccumulatorParam
from pyspark.sql.functions import size
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from sunledger.llm import periodic_runs, quality, substring_dedup, suffix_dedup, tokens
from sunledger.llm.token_counts import count_tokens
from tests.llm.support import random_text
from tests.support import collect_rows, write_parquet

WORKER_MEMORY_MB = 300
N_WORDS = 4_400_000

pytestmark = pytest.mark.skipif(
    not Path("/proc/self/statm").exists(), reason="reads Linux's /proc"
)


@pytest.fixture(scope="module")
def text() -> str:
    return random_text(random.Random(0), N_WORDS)


@pytest.fixture(scope="module")
def documents(spark, text, tmp_path_factory):
    """Return one document ending in a copy of its first 1000 bytes and a word repeated 20 times."""
    path = tmp_path_factory.mktemp("long") / "documents.parquet"
    row = (1, f"{text} x {text[:1000]} {'y ' * 20}", "web", "en")
    write_parquet(path, [row], "doc_id long, text string, source string, lang string")
    return spark.read.parquet(str(path))


@pytest.fixture(autouse=True)
def bounded_workers(spark, monkeypatch):
    """Return an accumulator of peak worker RSS growth, in MB, across ``mapInArrow`` tasks."""

    class MaxAccumulatorParam(AccumulatorParam):
        zero, addInPlace = staticmethod(lambda _: 0), staticmethod(max)

    def get_rss_mb() -> int:
        return (
            int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE >> 20
        )

    def profiled_map_in_arrow(df, func, schema):
        def run_profiled(batches):
            def sample_rss() -> None:
                while not done.wait(0.002):
                    rss_samples.append(get_rss_mb())

            rss_samples = [get_rss_mb()]
            done = threading.Event()
            threading.Thread(target=sample_rss, daemon=True).start()
            yield from func(batches)
            done.set()
            peak_growth_mb.add(max(rss_samples) - rss_samples[0])

        return original_map_in_arrow(df, run_profiled, schema)

    peak_growth_mb = spark.sparkContext.accumulator(0, MaxAccumulatorParam())
    original_map_in_arrow = DataFrame.mapInArrow
    monkeypatch.setattr(DataFrame, "mapInArrow", profiled_map_in_arrow)
    return peak_growth_mb


def test_pipeline_stays_within_memory_limit(spark, tmp_path, text, bounded_workers):
    rng = random.Random(1)
    benchmark_item = random_text(rng, 12)
    toxic_texts = [f"{random_text(rng, 9)} blorf." for _ in range(30)]
    texts = [*toxic_texts, *(random_text(rng, 10) for _ in range(30))]
    texts += [
        text,
        f"{text} more",
        f"{text}. blorf",
        f"{text.replace('w', 'v')} {benchmark_item}",
    ]
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(60)]
    write_parquet(
        tmp_path / "documents.parquet", [*enumerate(texts)], "doc_id long, text string"
    )
    write_parquet(tmp_path / "labels.parquet", labels, "doc_id long, toxic int")
    write_parquet(
        tmp_path / "benchmark.parquet",
        [(1, benchmark_item)],
        "item_id long, text string",
    )

    chunks_df = corpus_pipeline.run(spark, str(tmp_path)).filter("doc_id >= 60")
    ((doc_id, n_tokens, n_packed_tokens),) = collect_rows(
        chunks_df.groupBy("doc_id", "doc_tokens").sum("length")
    )
    assert doc_id == 60 and n_packed_tokens == n_tokens > N_WORDS
    assert bounded_workers.value < WORKER_MEMORY_MB


def test_substring_and_suffix_dedup_stay_within_memory_limit(
    text, documents, bounded_workers
):
    (n_words_removed,) = (
        substring_dedup.remove_repeated_windows(documents).select("n_removed").first()
    )
    (n_bytes_removed,) = (
        suffix_dedup.remove_later_repeats(documents).select("n_removed").first()
    )
    assert (n_words_removed, n_bytes_removed) == (
        2 * text[:1001].count(" "),
        1000 + (text[1000] == " "),
    )
    assert bounded_workers.value < WORKER_MEMORY_MB


def test_token_counts_and_quality_scoring_stay_within_memory_limit(
    documents, bounded_workers
):
    assert (
        count_tokens(documents, tokens.resolve_tokenizer_path()).collect()[0].n_tokens
        > N_WORDS
    )
    model = quality.QualityModel(
        quality.Dictionaries(b"w1 w2 " * 9, b""), (0.0,), (0.5,)
    )
    assert quality.score(documents, model).count() == 1
    assert bounded_workers.value < WORKER_MEMORY_MB


def test_periodic_runs_use_under_100_bytes_per_word(documents, bounded_workers):
    result_df = periodic_runs.collapse_runs(documents).select("n_removed", size("runs"))
    assert collect_rows(result_df) == [(19, 1)]
    assert bounded_workers.value < 100 * N_WORDS / 2**20
