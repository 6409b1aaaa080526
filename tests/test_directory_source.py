"""Reading a real directory of text files as a corpus."""

from __future__ import annotations

import gzip
import os

from termweights import session


def make_directory(root: str) -> None:
    files = {
        "a b%+.txt": b"x y\n",
        "empty": b"",
        "blank": b" \n",
        "bom": b"\xef\xbb\xbfq\rr\r\ns",
        # Made-up invalid UTF-8 bytes.
        "bad": bytes([0x61, 0xFF, 0x62, 0x20, 0x61, 0xFE, 0x62]),
        "_h": b"hidden marker",
        ".d": b"dot file",
    }
    for name, data in files.items():
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(data)
    with gzip.open(os.path.join(root, "z.gz"), "wb") as fh:
        fh.write(b"gz w")
    os.makedirs(os.path.join(root, "sub"))
    with open(os.path.join(root, "sub", "in"), "wb") as fh:
        fh.write(b"nested")


def test_scratch_folders_go_when_asked(spark):
    session.remove_scratch(spark)
    kept = session.stored(spark.range(3), "numbers")
    folder = kept.inputFiles()[0].rsplit("/", 1)[0]
    assert kept.count() == 3 and session.path_exists(spark, folder)
    assert session.remove_scratch(spark) == 1 and not session.path_exists(spark, folder)
    assert session.remove_scratch(spark) == 0
