"""Tests for the corpus operators' memory usage outside the executor heap. All text is synthetic."""

import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, col, rpad

import corpus_pipeline
from curbside.llm.text_arrays import span_hasher
from tests.llm.corpus import create_df

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Prints the anonymous RSS growth, in MB, of a fresh process after counting features in 30 MB of text.
COUNTING_SCRIPT = """
import re
from pathlib import Path

import pyarrow as pa

from curbside.llm import language_id

def resident():
    return int(re.search(r"RssAnon:\\s+(\\d+)", Path("/proc/self/status").read_text())[1]) / 1024

batch = pa.record_batch({"lang": ["aa"] * 6000, "text": [b"kamo tira " * 500] * 6000})
pa.default_memory_pool().release_unused()
before = resident()
assert sum(counts.num_rows for counts in language_id._count_features(iter([batch]), max_order=4))
print(resident() - before)
"""


@pytest.fixture
def folder(spark, tmp_path):
    docs_df = create_df(
        spark,
        [(1, "kamo tira", "aa", "s")],
        "doc_id long, text string, lang string, source string",
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    create_df(spark, [(1, "rati")], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


@pytest.mark.skipif(sys.platform != "linux", reason="reads /proc")
def test_worker_retains_little_memory_after_feature_counting():
    retained_mb = subprocess.check_output(
        [sys.executable, "-c", COUNTING_SCRIPT],
        cwd=Path(corpus_pipeline.__file__).parent,
    )
    assert float(retained_mb) < 30


@pytest.mark.parametrize(
    "stage", ["language_id", "simhash_near_dedup", "benchmark_decontamination"]
)
def test_stage_limits_arrow_batch_size_for_long_texts(
    spark, folder, with_settings, stage
):
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    with_settings({MAX_BATCH_BYTES_CONF: "64m"})
    dict(corpus_pipeline.STAGES)[stage](
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
    )
    texts_df = spark.range(3000, numPartitions=1).select(
        rpad(col("id").cast("string"), 10_000, " ka").alias("text")
    )
    batch_sizes = [
        size
        for (size,) in texts_df.select(
            arrow_udf(get_batch_bytes, "long")("text")
        ).collect()
    ]
    assert len(batch_sizes) == 3000 and max(batch_sizes) < 8 << 20


def test_pipeline_restores_arrow_batch_size_config(spark, folder, with_settings):
    with_settings({MAX_BATCH_BYTES_CONF: "50m"})
    assert [
        segment.text for segment in corpus_pipeline.run(spark, folder).collect()
    ] == ["kamo tira"]
    assert spark.conf.get(MAX_BATCH_BYTES_CONF) == "50m"


@pytest.mark.parametrize("length", [1, 1023, 1024, 1025, 3_000_000])
def test_span_hash_matches_polynomial_hash_at_any_offset(length):
    rng = np.random.default_rng(length)
    code_points = rng.integers(sys.maxunicode, size=length, dtype=np.uint32)
    starts = np.array([0, length - 1, *rng.integers(length, size=50)])
    ends = np.minimum(starts + 40, length)
    expected = [
        sum(
            code_point * 0x9E3779B97F4A7C15**power
            for power, code_point in enumerate(code_points[start:end].tolist(), 1)
        )
        % 2**64
        for start, end in zip(starts, ends, strict=True)
    ]
    assert span_hasher(code_points)(starts, ends).view(np.uint64).tolist() == expected
