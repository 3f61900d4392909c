"""Small edge-case tables. All names, records and corrupt files are synthetic."""

from datetime import UTC, datetime, timedelta
from math import inf, nan

import numpy as np

from modelyard.sources.schemas import PASSENGER_HEADERS
from tests.support.picture_files import (
    GREY,
    GREY_ALPHA,
    PALETTE,
    RGBA,
    encode_bmp,
    make_flat_jpeg,
    random_pixels,
    encode_png,
    encode_tiff,
    with_thumbnail,
)

HEADER = ",".join(PASSENGER_HEADERS)


def at(hours):
    return datetime(2025, 2, 28, tzinfo=UTC) + timedelta(hours=hours)


def edge_case_tables():
    return {
        "passengers": PASSENGERS,
        "passenger_files": PASSENGER_FILES,
        "passenger_exports": PASSENGER_EXPORTS,
        "districts": make_measurement_rows(
            8, lambda x: float(x @ np.arange(8) + np.sin(x[0] * 50))
        ),
        "tumours": make_measurement_rows(
            30, lambda x: int(x[0] + np.sin(x[1] * 50) > 0)
        ),
        "flowers": make_measurement_rows(4, lambda x: int(x[2] > 0)),
        "image_files": [
            (*path_parts, at(i), data)
            for i, (path_parts, data, _) in enumerate(PICTURE_FILES)
        ],
        "image_arrays": IMAGE_ARRAYS,
        "epoch_logs": epoch_logs(),
        "class_scores": CLASS_SCORES + CLASS_SCORES[:3],
        "value_scores": VALUE_SCORES + VALUE_SCORES[:2],
        "codebook": CODEBOOK,
    }


PASSENGERS = [
    (-4, 0, 3, 'Vale, "Ty" \\', "male", 1.0, 0, 0, "007", 0.0, "NA", "S"),
    (1, 1, 1, " spaced ", "female", 2.0, 1, 0, "7", -0.0, "", "C"),
    (2, 1, 1, "two\nlines", "female", 3.0, 1, 0, "10", 0.1 + 0.2, "B1 B2", "C"),
    (3, 0, 2, "cr\r\nlf", "male", 4.0, 0, 2, "2", -1.0, None, "S"),
    (4, None, 2, "lone\rreturn", "Male", nan, 0, 0, "2", nan, None, None),
    (5, None, None, "", "", inf, None, None, "", -0.5, '"', "unseen"),
    (6, None, 3, "#hash", "male", None, 0, 0, "\U0001f3ab", None, '""', None),
    (7, 2, 3, "null", "male ", -inf, 0, 0, "～", inf, '\\"', "Q"),
    (8, *[None] * 11),
    (9, 0, 3, "Ñ" * 5_000, "male", None, 0, 0, "2", 1e-9, "\t", None),
    (2**62, 1, 3, "far", None, 1e21, 0, 0, "10", 1e15, None, "Q"),
]

PASSENGER_FILES = [
    (
        "a.csv",
        at(0),
        f"﻿{HEADER}\r\n"
        '1,0,3,"Vale, ""Ty""",male,22.5,0,0,007,-7.25,NA,S\r\n'
        "\r\n"
        '"20","1","1","","female","NaN","0","0","N/A","0","null","C"\r\n'
        '21,1,2,back\\slash 5" tall, female ,,0,0,x ,.5\r\n'
        "20,1,1,again,female,30.\r\n"
        f'22,0,3,"{'a""' * 4_000}",male\r\n'
        "9223372036854775807,1,3,largest id,male",
    ),
    (
        "bad lines.csv",
        at(1),
        f"{HEADER}\n"
        '30,0,3,"unclosed,male\n'
        '31,0,3,"closed"badly,male\n'
        "32,0,3,n,male,1,0,0,t,1,c,S,\n"
        ",0,3,no id,male\n"
        "33,0,3.0,point in a whole number,male\n"
        "34,0,3,n,male,1e3\n"
        "35, 0,3,n,male\n"
        "+36,0,3,n,male\n"
        "9223372036854775808,0,3,n,male\n"
        f"37,0,3,n,male,{'9' * 400}\n"
        f"{HEADER}\n"
        " \n"
        '"\n',
    ),
    (
        "b.csv",
        at(0),
        'Sex,Agent,"PassengerId",Sex,Survived\nmale,x,1,female,1\nmale,x,40,,0\n',
    ),
    ("c older.csv", at(-5), "PassengerId,sex,Survived\n1,male,0\n41,male,0\n"),
    ("empty.csv", at(2), ""),
    ("header only.csv", at(2), f"{HEADER}\n"),
    ("no header.csv", at(2), "\n50,0,3\n"),
    ("no id.csv", at(2), "Survived,Sex\n0,male\n"),
    (
        "bulk.csv",
        at(3),
        "PassengerId,Pclass\n" + "".join(f"60,{i}\n" for i in range(2_500)),
    ),
]


def make_measurement_rows(width, label_fn):
    """Return 60 valid rows, 20 copies of the first, and rows with invalid features or null labels."""
    points = np.random.default_rng(width).normal(size=(60, width)) * np.geomspace(
        1, 100, width
    )
    rows = [(point.tolist(), label_fn(point)) for point in [*points, *[points[0]] * 20]]
    valid = points[1].tolist()
    invalid = [None, [], valid[:2], [*valid, 1.0]]
    invalid += [[*valid[:-1], value] for value in (None, nan, inf, -inf)]
    rows += [(features, target) for features in invalid for target in (1, None)]
    return [(2**33 + 7 * i, *row) for i, row in enumerate([*rows, (valid, None)])]


_COLOURS = random_pixels(1, 256)[0]
_INDEXES = random_pixels(3, 5)[..., 0]
_GREY = random_pixels(4, 3, 2)
_PNG = encode_png(random_pixels(9, 9))

# Each file is paired with its expected pixels, or None if it is not a complete, supported image.
_PIXELS_16_BIT = random_pixels(9, 3, 6).view(np.uint16)
PICTURE_FILES = [
    (
        ("Train/Two Words", "a.bmp"),
        encode_bmp(random_pixels(2, 3)),
        random_pixels(2, 3),
    ),
    (("Train/Two Words", "a.jpg"), make_flat_jpeg(), np.full((8, 8, 3), 128)),
    (
        ("Train/Two Words", "a.png"),
        encode_png(random_pixels(5, 4)),
        random_pixels(5, 4),
    ),
    (("Train/Two Words", "a.txt"), b"not a picture", None),
    (
        ("Train/Two Words", ".hid"),
        encode_png(random_pixels(2, 2, 4), RGBA),
        random_pixels(2, 2, 4)[..., :3],
    ),
    (
        ("Train/Two Words", "_b.c.JPG"),
        encode_png(_INDEXES, PALETTE, _COLOURS),
        _COLOURS[_INDEXES],
    ),
    (
        ("Train/Two Words", "10"),
        encode_png(_GREY[..., :1], GREY),
        _GREY[..., [0, 0, 0]],
    ),
    (("Train/Two Words", "2."), encode_png(_GREY, GREY_ALPHA), _GREY[..., [0, 0, 0]]),
    (
        ("Train/50%20+ [é]", "x:*?@~=.tiff"),
        encode_png(random_pixels(1, 1)),
        random_pixels(1, 1),
    ),
    (
        ("Train/50%20+ [é]", "ả" * 80 + ".png"),
        encode_bmp(random_pixels(7, 1)),
        random_pixels(7, 1),
    ),
    (
        ("Train/odd", "trailer.jpg"),
        make_flat_jpeg() + b"video\xff\xda",
        np.full((8, 8, 3), 128),
    ),
    (
        ("Train/odd", "thumbnail.jpg"),
        with_thumbnail(make_flat_jpeg()),
        np.full((8, 8, 3), 128),
    ),
    (
        ("Train/odd", "grey.png"),
        encode_png(np.uint16([[0xC805]]), GREY),
        np.full((1, 1, 3), 200),
    ),
    (("Train/odd", "deep.png"), encode_png(_PIXELS_16_BIT), _PIXELS_16_BIT >> 8),
    (
        ("Train/odd", "interlaced.png"),
        encode_png(_PIXELS_16_BIT, interlaced=True),
        _PIXELS_16_BIT >> 8,
    ),
    (("Train/odd", "not asked for.tif"), encode_tiff(random_pixels(2, 2)), None),
    (
        ("Train/broken", "only thumbnail.jpg"),
        with_thumbnail(make_flat_jpeg())[:-2],
        None,
    ),
    (("Train/broken", "empty.png"), b"", None),
    (("Train/broken", "cut.png"), _PNG[:-5], None),
    (("Train/broken", "cut.jpg"), make_flat_jpeg()[:-2], None),
    (("Train/broken", "cut.bmp"), encode_bmp(random_pixels(9, 9))[:-1], None),
    (("Train/broken", "hollow.png"), _PNG[:90] + _PNG[-12:], None),
    (("Test/only here", "a.png"), encode_png(random_pixels(3, 3)), random_pixels(3, 3)),
    (("Train", "stray.png"), encode_png(random_pixels(3, 3)), random_pixels(3, 3)),
    (
        ("Train/Two Words/deeper", "a.png"),
        encode_png(random_pixels(3, 3)),
        random_pixels(3, 3),
    ),
    (("train/lower", "notes.txt"), b"BM is how this note begins", None),
]

IMAGE_ARRAYS = [
    (1, "b", 2, 3, random_pixels(2, 3).tobytes()),
    (2, "b", 2, 3, random_pixels(2, 3).tobytes()),
    (3, "B", 1, 1, b"\x00\x80\xff"),
    (4, None, 100, 100, random_pixels(100, 100).tobytes()),
    (5, "é", 1, 9, random_pixels(1, 9).tobytes()),
    (6, "", 131, 7, random_pixels(131, 7).tobytes()),
    (7, "no pixels", 2, 3, None),
    (8, "b", 2, 3, b"cut"),
    (9, "b", None, 3, b""),
    (10, "b", 0, 3, b""),
    (11, "b", -1, -1, b"abc"),
    (2**40, "b", 2**31 - 1, 2**31 - 1, b"abc"),
]


def epoch_logs():
    losses_by_run = {
        1: [1, 0.8, 0.79995, 0.81, 0.82, 0.83, 0.84, 0.85, 0.5],
        2: [nan, inf, -inf, nan, nan, 0.1],
        3: [None, None],
        4: [1, 1, None, 1, 1, None, 1, 1, *[2] * 20],
        5: [1 - 0.00006 * epoch for epoch in range(30)],
        6: [0.79995],
    }
    rows = [
        (
            run,
            epoch * (2 if run == 4 else 1),
            loss,
            0.5,
            loss,
            inf if run == 6 else 0.25,
            at(epoch),
        )
        for run, losses in losses_by_run.items()
        for epoch, loss in enumerate(losses, 1)
    ]
    restarted_rows = [
        (7, 1, 1.0, 0.5, 0.1, 0.5, at(1)),
        (7, 1, None, nan, None, 0.6, at(2)),
    ]
    return rows + rows[:4] + restarted_rows


CLASS_SCORES = [
    (i, model, codebook, true_class, probabilities, at(i * 5))
    for i, (model, codebook, true_class, probabilities) in enumerate(
        [
            (1, "species", 0, [0.4, 0.4, 0.2]),
            (1, "species", 0, [0.0, 1.0, 0.0]),
            (1, "species", 1, [0.0, 1.0, 0.0]),
            (1, "species", 1, [0.1, 0.1, 0.78125]),
            (1, "species", 3, [0.1, 0.1, 0.84375]),
            (1, "species", -1, [0.1, 0.12345, 0.1]),
            (1, "species", 2**40, [12.5, 0.1]),
            (1, "species", None, [0.2, 0.8]),
            (1, "species", 0, None),
            (1, "species", 0, []),
            (1, "species", 0, [0.9, None]),
            (1, "species", 0, [0.9, nan]),
            (1, "Species", 0, [0.9, 0.1]),
            (2, "species", 1, [0.9, 0.1]),
            (2, "species", 0, [0.9, 0.1]),
            (3, "unknown", 0, [1.0]),
            (4, "species", 0, [inf, 0.1]),
        ]
    )
]

VALUE_SCORES = [
    (i, *row, at(i))
    for i, row in enumerate(
        [
            *[
                (1, 1.0, 1.0),
                (1, 2.0, 2.0),
                (1, 3.0, 4.0),
                (1, None, 1.0),
                (1, 1.0, nan),
            ],
            *[(2, 0.1, 0.1)] * 3,
            *[(3, 0.1, 0.1), (3, 0.1, 0.2), (4, 5.0, 6.0), (5, inf, 1.0)],
            *[(6, 1e9 + 1, 1e9 + 1), (6, 1e9 + 2, 1e9 + 2), (6, 1e9 + 3, 1e9 + 4)],
        ]
    )
]

CODEBOOK = [
    ("passenger_columns", 1, "survived", "a note"),
    ("district_features", 7, "med_inc", None),
    ("district_features", 2, "med_inc", None),
    ("district_features", 8, "latitude", None),
    ("district_features", 0, "longitude", None),
    ("tumour_features", 29, "last", None),
    ("species", 0, "first", None),
    ("species", 1, "second", None),
]


PASSENGER_EXPORTS = [
    (
        "1.csv",
        "a b",
        '\ufeffId,Fare,"No. 1",Day,Gone\r\n007,1,7,2025-01-02,NA\r\n+7,"2.",007,,\r\n',
    ),
    (
        "2.csv",
        "a b",
        'Id,Fare,No. 1,Day,Gone\n\n-4,-.5e+1, 7\n1,2,3,4,5,6\nx,"open\nnull,N/A,NaN',
    ),
    ("3.csv", "a b", ""),
    ("4.csv", "names", "x,X,x,,big\n1,a,text,1e999,9223372036854775808\n"),
    ("5.csv", "names", "late,x\n-0.0,3\n0,\n"),
    ("6.csv", "header only", "Id\n"),
    ("7.csv", "unusable", 'Id,"Fare\n1,2\n'),
]
