"""Test the CLI and shared folder configuration."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.compare import assert_equals_sql, rows
from wakeline.cli import main
from wakeline.plans.catalog import get_all_queries, load_equivalent_sql
from wakeline.plans.replication.queries import snapshot_then_follow
from wakeline.session import (
    SHARED_FOLDER_SETTING,
    get_shared_folder,
    resolve_work_folder,
)

QUERIES = get_all_queries()


@pytest.mark.parametrize(
    ("command", "name"),
    [
        (
            "count --source {data}/click_log.parquet --by product_id",
            "click_counts_per_minute",
        ),
        ("lag --source {data}/click_log.parquet", "event_window_lag"),
        ("run fuzzy_search --data {data}", "fuzzy_search"),
    ],
)
def test_command_writes_expected_output(spark, data_dirs, tmp_path, command, name):
    main(
        [
            *command.format(data=data_dirs["odd"]).split(),
            "--output",
            f"{tmp_path}/result",
        ]
    )
    result = spark.read.parquet(f"{tmp_path}/result")
    assert_equals_sql(result, load_equivalent_sql(QUERIES[name]), data_dirs["odd"])


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"| `{name}` |" not in readme] == []


def test_work_folders_are_unique_and_under_configured_shared_folder(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(SHARED_FOLDER_SETTING, str(tmp_path))
    assert resolve_work_folder(session).startswith(f"{tmp_path}/")
    assert resolve_work_folder(session) != resolve_work_folder(session)


def test_cluster_does_not_fall_back_to_local_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
