"""Small image files with known pixels, and a decoder for the PNGs that the jobs write."""

import struct
import zlib

import numpy as np

GREY = 0
RGB = 2
PALETTE = 3
GREY_ALPHA = 4
RGBA = 6


def random_pixels(height, width, channels=3, seed=0):
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), np.uint8
    )


def encode_png(values, colour_type=RGB, palette=None, interlaced=False):
    """Encode 8-bit or 16-bit samples as a PNG; 16-bit scanlines use the Sub filter."""
    height, width, channels = values.shape if values.ndim == 3 else (*values.shape, 1)
    header = struct.pack(
        ">IIBBBBB", width, height, 8 * values.itemsize, colour_type, 0, 0, interlaced
    )
    chunks = [(b"IHDR", header), (b"gAMA", struct.pack(">I", 25_000))]
    if palette is not None:
        chunks.append((b"PLTE", palette.tobytes()))

    def encode_scanline(row):
        if values.itemsize == 1:
            return b"\0" + row.tobytes()
        pixels = np.frombuffer(row.astype(">u2").tobytes(), np.uint8).reshape(
            -1, 2 * channels
        )
        return b"\1" + np.diff(pixels, axis=0, prepend=np.uint8(0)).tobytes()

    passes = [values[::8, ::8]]
    for step in (8, 4, 2):
        passes += [
            values[::step, step // 2 :: step],
            values[step // 2 :: step, :: step // 2],
        ]
    scanlines = b"".join(
        encode_scanline(row)
        for part in (passes if interlaced else [values])
        for row in part
        if row.size
    )
    chunks += [(b"IDAT", zlib.compress(scanlines)), (b"IEND", b"")]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
        for chunk_type, data in chunks
    )


def encode_bmp(image):
    height, width = image.shape[:2]
    body = b"".join(
        row[:, ::-1].tobytes() + bytes(-width * 3 % 4) for row in image[::-1]
    )
    info_header = struct.pack(
        "<IiiHHIIiiII", 40, width, height, 1, 24, 0, len(body), 0, 0, 0, 0
    )
    return b"BM" + struct.pack("<IHHI", 54 + len(body), 0, 0, 54) + info_header + body


def _encode_literal_lzw(data):
    """Encode as LZW using only 9-bit literals, clearing the table before the code width would grow."""
    codes = [
        code
        for offset in range(0, len(data), 200)
        for code in (256, *data[offset : offset + 200])
    ]
    bits = "".join(f"{code:09b}" for code in (*codes, 257))
    return np.packbits(list(map(int, bits))).tobytes()


def _encode_literal_pack_bits(data):
    runs = (data[offset : offset + 128] for offset in range(0, len(data), 128))
    return b"".join(bytes([len(run) - 1]) + run for run in runs)


TIFF_COMPRESSIONS = {
    "plain": (1, bytes),
    "lzw": (5, _encode_literal_lzw),
    "deflate": (8, zlib.compress),
    "pack-bits": (32773, _encode_literal_pack_bits),
}


def encode_tiff(
    image,
    order="<",
    compression="plain",
    rows=None,
    tile=None,
    planar=False,
    differences=False,
    tags=None,
):
    """Encode an image as a TIFF in strips of ``rows`` rows or square tiles, preserving its sample type."""
    (height, width, samples), (scheme, compress) = (
        image.shape,
        TIFF_COMPRESSIONS[compression],
    )
    block_height, block_width = (tile, tile) if tile else (rows or height, width)
    padded = np.pad(
        image,
        [(0, -height % block_height if tile else 0), (0, -width % block_width), (0, 0)],
    )
    blocks = [
        plane[top : top + block_height, left : left + block_width]
        for plane in (np.dsplit(padded, samples) if planar else [padded])
        for top in range(0, height, block_height)
        for left in range(0, width, block_width)
    ]
    if differences:
        blocks = [
            np.diff(block, axis=1, prepend=image.dtype.type(0)) for block in blocks
        ]
    payloads = [
        compress(block.astype(image.dtype.newbyteorder(order)).tobytes())
        for block in blocks
    ]
    sizes = list(map(len, payloads))
    data_offset = 1024
    offsets = (data_offset + np.cumsum([0, *sizes[:-1]])).tolist()
    short_tags = {
        256: [width],
        257: [height],
        258: [8 * image.itemsize] * samples,
        259: [scheme],
    }
    short_tags |= {
        262: [1 + (samples > 2)],
        277: [samples],
        284: [1 + planar],
        317: [1 + differences],
    }
    short_tags |= ({322: [tile], 323: [tile]} if tile else {278: [block_height]}) | (
        tags or {}
    )
    long_tags = {324: offsets, 325: sizes} if tile else {273: offsets, 279: sizes}
    entries, overflow = b"", b""
    for tag, values in sorted((short_tags | long_tags).items()):
        packed = struct.pack(
            f"{order}{len(values)}{'I' if tag in long_tags else 'H'}", *values
        )
        if len(packed) > 4:
            packed, overflow = (
                struct.pack(f"{order}I", 256 + len(overflow)),
                overflow + packed,
            )
        entries += struct.pack(
            f"{order}HHI4s", tag, 3 + (tag in long_tags), len(values), packed
        )
    header = (b"II" if order == "<" else b"MM") + struct.pack(
        f"{order}HIH", 42, 8, len(entries) // 12
    )
    return ((header + entries).ljust(256, b"\0") + overflow).ljust(
        data_offset, b"\0"
    ) + b"".join(payloads)


def with_thumbnail(jpeg):
    return jpeg[:2] + b"\xff\xe1" + struct.pack(">H", len(jpeg) + 2) + jpeg + jpeg[2:]


def make_flat_jpeg():
    """Build an 8x8 greyscale baseline JPEG whose coefficients are all zero, so every pixel is 128."""

    def encode_segment(marker, data):
        return bytes([0xFF, marker]) + struct.pack(">H", len(data) + 2) + data

    single_symbol_huffman_table = bytes([1] + [0] * 15 + [0])
    return b"".join(
        [
            b"\xff\xd8",
            encode_segment(0xDB, bytes([0] + [1] * 64)),
            encode_segment(0xC0, struct.pack(">BHHBBBB", 8, 8, 8, 1, 1, 0x11, 0)),
            encode_segment(0xC4, b"\x00" + single_symbol_huffman_table),
            encode_segment(0xC4, b"\x10" + single_symbol_huffman_table),
            encode_segment(0xDA, bytes([1, 1, 0, 0, 63, 0])),
            b"\x3f\xff\xd9",
        ]
    )


def decode_png(content):
    """Decode an 8-bit RGB PNG to a pixel array. Only the None and Up scanline filters are supported."""
    assert content.startswith(b"\x89PNG\r\n\x1a\n")
    chunks, offset = {}, 8
    while offset < len(content):
        (size,) = struct.unpack_from(">I", content, offset)
        body = content[offset + 4 : offset + 8 + size]
        assert struct.unpack_from(">I", content, offset + 8 + size) == (
            zlib.crc32(body),
        )
        chunks[body[:4]] = chunks.get(body[:4], b"") + body[4:]
        offset += 12 + size
    width, height, *format_fields = struct.unpack(">IIBBBBB", chunks[b"IHDR"])
    assert format_fields == [8, RGB, 0, 0, 0] and b"IEND" in chunks
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, -1
    )
    pixel_rows = [np.zeros(width * 3, np.uint8)]
    for scanline in scanlines:
        pixel_rows.append(
            {0: scanline[1:], 2: scanline[1:] + pixel_rows[-1]}[scanline[0]]
        )
    return np.array(pixel_rows[1:]).reshape(height, width, 3)
