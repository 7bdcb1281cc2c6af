"""Tests that pipeline runs resume after a failure and never reuse an incomplete or stale checkpoint."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import concat, lit, raise_error

from showloom.llm.runs import run_stages
from tests.helpers import collect_sorted
from tests.llm.corpus import create_documents_df


@pytest.fixture
def run(spark, tmp_path):
    """Provide a runner whose stages append their names to the text. It returns the texts and executed stage names."""
    for corpus in ("x", "y"):
        create_documents_df(spark, [(1, corpus)]).write.parquet(
            f"{tmp_path}/{corpus}/documents.parquet"
        )

    def run(
        stage_names, corpus="x", failing_stage=None, run_dir=f"{tmp_path}/run [1]/"
    ):
        executed_stages = []

        def make_stage(name):
            def stage(spark, docs_df, data_dir):
                executed_stages.append(name)
                suffix = (
                    raise_error("A failure made up for the test.")
                    if name == failing_stage
                    else lit(name)
                )
                return docs_df.withColumn("text", concat("text", suffix))

            return stage

        result_df = run_stages(
            spark,
            [(name, make_stage(name)) for name in stage_names],
            f"{tmp_path}/{corpus}",
            run_dir,
        )
        return collect_sorted(result_df, "text"), "".join(executed_stages)

    return run


def test_run_resumes_from_failed_stage(run):
    with pytest.raises(PySparkException, match="made up"):
        run("abc", failing_stage="b")
    assert run("abc") == ([("xabc",)], "bc")
    assert run("abc") == ([("xabc",)], "")


def test_stage_reruns_when_input_changes(run):
    run("abc")
    assert run("adc") == ([("xadc",)], "dc")
    assert run("abc", corpus="y") == ([("yabc",)], "abc")


def test_stages_always_rerun_without_run_dir(run):
    assert run("a", run_dir=None) == run("a", run_dir=None) == ([("xa",)], "a")
