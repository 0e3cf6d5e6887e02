from mealmile.catalog import QUERIES
from mealmile.cli import main
from tests.building import read_stored_table
from tests.comparing import assert_matches_sql


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_run_writes_results_and_job_tables_to_output_dir(
    spark, data_dir, output_dir, capsys
):
    for name in ("weekly_sla", "sla_cube"):
        main(["run", name, data_dir, "--output-dir", output_dir])
        assert "on_time_orders" in capsys.readouterr().out
        assert_matches_sql(read_stored_table(spark, output_dir, name), name, data_dir)


def test_sql_command_queries_warehouse_tables(spark, awkward_dir, capsys):
    main(["sql", awkward_dir, "SELECT count(*) FROM fact_orders"])
    assert "600" in capsys.readouterr().out
