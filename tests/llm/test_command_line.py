from pathlib import Path

from mealmile.llm.__main__ import main
from tests.building import read_stored_table


def test_writes_result_table_alongside_output_files(
    spark, data_dir, output_dir, capsys
):
    main(["token_stream", data_dir, output_dir])
    assert "ids_crc32" in capsys.readouterr().out and list(
        Path(output_dir).glob("*.dac")
    )
    documents = read_stored_table(spark, data_dir, "documents")
    assert (
        read_stored_table(spark, output_dir, "token_stream").count()
        == documents.count()
    )
