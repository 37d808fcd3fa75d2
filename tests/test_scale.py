"""Test cluster requirements: skew join handling, column pruning and a shared checkpoint path."""

from types import SimpleNamespace

import pytest
from pyspark.sql.streaming import StreamingQuery

from skirmish.operators import (
    evaluation,
    moves,
    requests,
    round_robin,
)
from skirmish.sources.storage import ensure_checkpoint_dir
from skirmish.streaming.battles import stream_rolling_rule_accuracy
from skirmish.streaming.requests import stream_damage_scoring
from tests.tables import (
    TYPE_CHART,
    timestamp_at,
    make_creature,
    species_body,
    write_tables,
)


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Write multi-file input tables with skew: one hot key accounts for half of the rows."""
    input_dir = tmp_path_factory.mktemp("hot")
    for file_index in range(8):
        keys = {
            n: n if n % 2 else 0
            for n in range(2000 * file_index, 2000 * (file_index + 1))
        }.items()
        write_tables(
            input_dir,
            creatures=[
                make_creature(n, f"no {key}", moves=f"move {key}") for n, key in keys
            ],
            damage_requests=[
                (n, timestamp_at(0), f"no {key}", f"no {n}", n, "Ash", True)
                for n, key in keys
            ],
            battles=[(n, timestamp_at(n), key, n, True) for n, key in keys],
            species_responses=[
                (n, timestamp_at(0), f"no {n}", 200, species_body("jab"))
                for n, _ in keys
            ],
            move_cache=[
                (f"move-{n}", True, "jab", "ash", "physical", 40, 0) for n, _ in keys
            ],
        )
    return write_tables(input_dir, type_chart=TYPE_CHART, move_responses=[])


@pytest.fixture
def explained_steps(spark, monkeypatch):
    """Print the executed plan for each checkpoint and streaming query within a job."""
    for cls, method_name in [
        (type(spark.range(0)), "checkpoint"),
        (StreamingQuery, "awaitTermination"),
    ]:

        def run_and_explain(self, original_method=getattr(cls, method_name)):
            result = original_method(self)
            self.explain()
            return result

        monkeypatch.setattr(cls, method_name, run_and_explain)


@pytest.mark.parametrize(
    ("job", "hot_key"),
    [
        (requests.expected_damage, "attacker"),
        (moves.role_shift_after_filter, "name"),
        (moves.move_coverage, "slug"),
        (round_robin.global_duel_standings, "pool"),
        (evaluation.battle_feature_encoding, "p1_species"),
        (stream_damage_scoring, "attacker"),
        (stream_rolling_rule_accuracy, "p1_id"),
    ],
)
def test_lookup_joins_split_skewed_partitions(
    spark, hot_dir, spread_out, settings, explained_steps, capsys, job, hot_key
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    result_df = job(spark, hot_dir)
    result_df.collect()

    result_df.explain()
    assert f"Join(skew=true) [{hot_key}#" in capsys.readouterr().out


def test_name_lookup_prunes_roster_scan_to_two_columns(spark, small_dir, capsys):
    requests.request_name_lookup(spark, small_dir).explain("formatted")

    read_schemas = {
        line
        for line in capsys.readouterr().out.splitlines()
        if "struct<creature_id" in line
    }
    assert read_schemas == {"ReadSchema: struct<creature_id:bigint,species:string>"}


def test_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in ensure_checkpoint_dir(spark)


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
