"""Test reading line-numbered text blocks from Spark's text source."""

import re
from collections import defaultdict

import pytest

from modelyard.session import with_settings
from modelyard.sources import text_blocks
from modelyard.sources.deliveries import validate_lines, read_delivery_folder
from modelyard.sources.text_blocks import read_text_blocks
from modelyard.streaming.passengers import stream_death_rate_by_sex
from tests.support.comparison import rows

UTF8_BOM = "\N{BYTE ORDER MARK}".encode()
LONG_CONTENT = b"".join(b"line %d\r\n" % i for i in range(2_500))
# Synthetic test files; the invalid UTF-8 bytes are intentional.
FILES = {
    "long": LONG_CONTENT,
    "a b/50%20+#.csv": b"h\n\n\nlone\rreturn\n",
    "_skipped/x=1/endless": b"h\r\nlast\r",
    "one endless line": b"h\r",
    "marked": UTF8_BOM + b"h\nx\n",
    "marked and endless": UTF8_BOM + b"h\n" + UTF8_BOM + b"x",
    "only a mark": UTF8_BOM,
    "only an end": b"\n",
    "empty": b"",
    "invalid": b"\xff\xfe\n\xc3\xa9\xc3",
    "wide": b"h\n" + "é".encode() * 3_000 + b"\nz",
    ".hidden": b"1\n2",
    "_hidden and empty": b"",
    "a:b [é]*": LONG_CONTENT,
    "not compressed.gz": b"plain\n",
}


@pytest.fixture
def root(tmp_path):
    for name, content in FILES.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    return str(tmp_path)


@pytest.mark.parametrize(
    ("bytes_per_split", "files_per_scan", "scheme"),
    [(13, 100, ""), (2**20, 4, "file://")],
)
def test_ordered_blocks_reconstruct_file_contents(
    spark, root, monkeypatch, bytes_per_split, files_per_scan, scheme
):
    monkeypatch.setattr(text_blocks, "FILES_PER_SCAN", files_per_scan)
    split_conf = {
        "spark.sql.files.maxPartitionBytes": bytes_per_split,
        "spark.sql.files.maxPartitionNum": 8,
    }
    with with_settings(spark, split_conf):
        blocks_df = read_text_blocks(spark, f"{scheme}{root}/")
    text_by_file = defaultdict(str)
    expected = {
        name: content.removeprefix(UTF8_BOM).decode(errors="replace")
        for name, content in FILES.items()
    }
    for block in sorted(blocks_df.collect(), key=lambda block: block.lines_before):
        assert block.lines_before == text_by_file[block.file_name].count("\n")
        assert (
            block.line_count == len(re.findall(r"[^\n]*\n|[^\n]+", block.text)) <= 1_000
        )
        assert block.first_line == re.match(r"[^\n]*\n?", expected[block.file_name])[0]
        text_by_file[block.file_name] += block.text
    assert text_by_file == expected


def test_file_with_regular_name_is_read_without_python_workers(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(text_blocks, "map_batches", None)
    (tmp_path / "a.csv").write_text("PassengerId\n7\n")
    lines_df = validate_lines(read_delivery_folder(spark, str(tmp_path)))
    lines_df.explain()
    assert not re.search("Python|Arrow|Exchange hash", capsys.readouterr().out)
    assert rows(lines_df.select("line_no", "passenger_id")) == [(1, None), (2, 7)]


def test_empty_directory_returns_no_blocks(spark, tmp_path):
    assert rows(read_text_blocks(spark, str(tmp_path))) == []


def test_stream_backfills_from_csv_directory(spark, tmp_path):
    (tmp_path / "passenger_files").mkdir()
    lines = "".join(
        f"{i},{i % 4 // 2},{['male', 'female'][i % 2]}\n" for i in range(2_400)
    )
    (tmp_path / "passenger_files/a.csv").write_text(
        f"PassengerId,Survived,Sex\n{lines}"
    )
    rates_df = stream_death_rate_by_sex(spark, str(tmp_path)).select("total", "deaths")
    assert rows(rates_df) == [(1_200, 600)] * 2
