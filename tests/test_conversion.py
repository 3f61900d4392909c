import os
from pathlib import Path

import numpy as np
import pytest

from modelyard.filesystem import Folder
from modelyard.plans import picture_folders, picture_folders_sql
from modelyard.sources import pictures
from modelyard.sources.tables import read_table
from modelyard.streaming.pictures import stream_image_conversion
from modelyard.workspace import new_scratch_path
from tests.support.awkward import PICTURE_FILES, at
from tests.support.comparison import assert_matches_sql, collect_by_key, rows
from tests.support.picture_files import (
    random_pixels,
    encode_png,
    decode_png,
    encode_tiff,
)
from tests.support.tables import read_file_tree, read_output_rows, write_tables

PIXELS = {name: pixels for name, _, pixels in PICTURE_FILES if pixels is not None}


@pytest.fixture
def unpacked_dir(tmp_path):
    for (folder, name), content, _ in PICTURE_FILES:
        (tmp_path / "image_files" / folder).mkdir(parents=True, exist_ok=True)
        (tmp_path / "image_files" / folder / name).write_bytes(content)
    return str(tmp_path)


def modification_times(root):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root).rglob("*")
        if path.is_file()
    }


@pytest.mark.parametrize("files_per_scan", [5, 1_000])
def test_decodes_only_valid_images(
    spark, awkward_dir, out_dir, monkeypatch, files_per_scan
):
    monkeypatch.setattr(pictures, "FILES_PER_SCAN", files_per_scan)
    summaries = picture_folders.decode_image_files(spark, awkward_dir, out_dir)
    summaries = collect_by_key(summaries, "folder", "file_name")
    assert set(summaries) == set(PIXELS)
    for image in read_output_rows(out_dir, "pictures"):
        name = image["folder"], image["file_name"]
        expected = PIXELS[name]
        assert image["pixels"] == expected.astype(np.uint8).tobytes()
        expected_stats = (
            *expected.shape[:2],
            *expected.mean(axis=(0, 1)),
            expected[0].mean(),
        )
        assert summaries[name][3:] == pytest.approx(expected_stats)
    formats = [
        summaries["Train/Two Words", name][2] for name in ("a.bmp", "a.jpg", "_b.c.JPG")
    ]
    assert formats == ["bmp", "jpeg", "png"]


def test_directory_scan_and_decode_match_table_source(spark, unpacked_dir, awkward_dir):
    scan_df = picture_folders.image_folder_scan(spark, unpacked_dir)
    assert_matches_sql(scan_df, picture_folders_sql.LABELLED_FILES, awkward_dir)
    decoded_df = pictures.decode_images(spark, f"{unpacked_dir}/image_files")
    assert set(collect_by_key(decoded_df, "folder", "file_name")) == set(PIXELS)


def test_manifest_reports_status_of_every_file(
    spark, unpacked_dir, awkward_dir, out_dir
):
    manifest = rows(picture_folders.convert_images_to_png(spark, unpacked_dir, out_dir))
    assert len(manifest) == len(PICTURE_FILES)
    expected_files = {}
    for folder, name, *outcome in manifest:
        if folder.count("/") != 1 or folder.startswith("train"):
            assert outcome == ["misplaced", None, None, None]
        elif (pixels := PIXELS.get((folder, name))) is None:
            assert outcome == ["unreadable", None, None, None]
        else:
            path = f"{folder.replace('/', '_png/')}/{os.path.splitext(name)[0]}.png"
            status = "superseded" if name in ("a.bmp", "a.jpg") else "converted"
            assert outcome == [status, path, *pixels.shape[:2]]
            if status == "converted":
                expected_files[path] = pixels.tolist()
    written = read_file_tree(f"{out_dir}/png")
    assert {
        path: decode_png(content).tolist() for path, content in written.items()
    } == expected_files

    assert (
        rows(picture_folders.convert_images_to_png(spark, awkward_dir, out_dir))
        == manifest
    )
    assert read_file_tree(f"{out_dir}/png") == written


def test_incremental_run_converts_only_missing_or_stale_files(spark, tmp_path, out_dir):
    def make_file_row(name, hour):
        return "Train/c", name, at(hour), encode_png(random_pixels(2, 2, seed=hour))

    def run_update(files):
        data_dir = write_tables(tmp_path / f"{len(files)} files", image_files=files)
        return rows(picture_folders.update_png_folders(spark, data_dir, out_dir))

    unchanged = [make_file_row("kept.png", 1), make_file_row("beaten.bmp", 2)]
    run_update([*unchanged, make_file_row("edited.png", 3)])
    first_mtimes = modification_times(out_dir)
    changed = [
        make_file_row("kept.bmp", 4),
        make_file_row("beaten.jpg", 5),
        make_file_row("edited.png", 6),
        make_file_row("new.png", 7),
    ]
    all_files = [*unchanged, *changed, ("Train/c", "kept.txt", at(8), b"")]
    assert run_update(all_files) == [
        ("Train_png/c/beaten.png", "beaten.jpg", "replaced"),
        ("Train_png/c/edited.png", "edited.png", "replaced"),
        ("Train_png/c/kept.png", "kept.png", "kept"),
        ("Train_png/c/new.png", "new.png", "added"),
    ]
    png_dir = Path(out_dir, "png/Train_png/c")
    second_mtimes = modification_times(out_dir)
    assert second_mtimes[png_dir / "kept.png"] == first_mtimes[png_dir / "kept.png"]
    for stem, hour in {"kept": 1, "beaten": 5, "edited": 6, "new": 7}.items():
        assert (
            decode_png((png_dir / f"{stem}.png").read_bytes())
            == random_pixels(2, 2, seed=hour)
        ).all()

    assert {outcome for *_, outcome in run_update(all_files)} == {"kept"}
    assert modification_times(out_dir) == second_mtimes


def test_converts_tiff_files_when_enabled(spark, tmp_path):
    scan = random_pixels(3, 4, seed=1)
    photo = random_pixels(3, 4, seed=2)
    tiff_16bit = encode_tiff(scan.astype(np.uint16) << 8 | 0xFF, ">", "deflate")
    contents = {
        "a.png": encode_png(photo),
        "a.tif": tiff_16bit,
        "b.tif": encode_tiff(scan),
        "c.png": encode_png(photo),
    }
    files = [("Train/c", name, at(1), content) for name, content in contents.items()]
    data_dir = write_tables(tmp_path / "data", image_files=files)
    formats = pictures.ALL_FORMATS
    manifest_df = picture_folders.convert_images_to_png(
        spark, data_dir, f"{tmp_path}/once", formats
    )
    assert [status for _, _, status, *_ in rows(manifest_df)] == [
        "superseded",
        *["converted"] * 3,
    ]
    written = read_file_tree(tmp_path / "once/png/Train_png/c")
    expected = {"a.png": scan.tolist(), "b.png": scan.tolist(), "c.png": photo.tolist()}
    assert {
        name: decode_png(content).tolist() for name, content in written.items()
    } == expected

    assert (
        picture_folders.update_png_folders(spark, data_dir, f"{tmp_path}/twice").count()
        == 2
    )
    updated_df = picture_folders.update_png_folders(
        spark, data_dir, f"{tmp_path}/twice", formats
    )
    assert [outcome for *_, outcome in rows(updated_df)] == [
        "replaced",
        "added",
        "kept",
    ]
    assert read_file_tree(tmp_path / "twice/png/Train_png/c") == written
    with pytest.raises(ValueError, match="Unknown picture formats"):
        picture_folders.decode_image_files(spark, data_dir, formats=["jpg"])


def test_streaming_output_matches_batch(spark, any_dir, tmp_path):
    manifest_df = picture_folders.convert_images_to_png(
        spark, any_dir, f"{tmp_path}/batch"
    )
    converted_df = manifest_df.filter("status = 'converted'")
    ledger_df = stream_image_conversion(spark, any_dir, f"{tmp_path}/stream")
    assert rows(ledger_df) == rows(
        converted_df.select("output_path", "file_name", "height", "width")
    )
    assert read_file_tree(tmp_path / "stream/png") == read_file_tree(
        tmp_path / "batch/png"
    )


def scratch_files(spark, prefix):
    scratch_root = Path(Folder(new_scratch_path(spark, "any")).root).parent
    return {path for path in scratch_root.glob(f"{prefix}-*/**/*") if path.is_file()}


def test_completed_stream_cleans_up_decoded_images(spark, awkward_dir, out_dir):
    before = scratch_files(spark, "decoded-pictures")
    assert stream_image_conversion(spark, awkward_dir, out_dir).count()
    assert scratch_files(spark, "decoded-pictures") == before
    assert sorted(os.listdir(out_dir)) == [
        "_JOB",
        "checkpoint",
        "landing",
        "ledger",
        "png",
    ]


def test_stages_one_batch_of_files_at_a_time(spark, awkward_dir, monkeypatch):
    before = scratch_files(spark, "picture-files")
    staged = []
    original_decode = pictures._decode_trays

    def decode_spy(*args):
        staged.append(scratch_files(spark, "picture-files") - before)
        return original_decode(*args)

    monkeypatch.setattr(pictures, "_decode_trays", decode_spy)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    decoded_df = pictures.decode_files(
        read_table(spark, awkward_dir, "image_files").repartition(4)
    )
    assert set(collect_by_key(decoded_df, "folder", "file_name")) == set(PIXELS)
    assert len(staged) == 2 and not staged[0] & staged[1]
    assert scratch_files(spark, "picture-files") == before


def test_failed_write_leaves_no_partial_file_in_destination(tmp_path):
    (tmp_path / "tree/class/taken.png/by a folder").mkdir(parents=True)
    with pytest.raises(OSError):
        Folder(f"{tmp_path}/tree").write(
            "class/taken.png", b"x", via=Folder(f"{tmp_path}/aside")
        )
    assert not read_file_tree(tmp_path / "tree") and read_file_tree(tmp_path / "aside")
