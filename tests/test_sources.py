"""File readers on small files written by the tests."""

import json
import tarfile


def test_roles_read_their_own_view(spark):
    from estatelake.operators.masking import register_secure_view

    register_secure_view(spark.createDataFrame([("m***",)], "name string"), "secure_people", "viewer")
    register_secure_view(spark.createDataFrame([("made up",)], "name string"), "secure_people", "admin")
    assert spark.sql("SELECT name FROM secure_people_viewer").first().name == "m***"


def test_attribute_tables_in_legacy_encodings():
    import struct

    import pytest

    from estatelake.sources.shapes import decode_dbf, text_encoding

    name = "商業地域".encode("cp932").ljust(12)
    field = b"zone".ljust(11, b"\x00") + b"C" + b"\x00" * 4 + bytes([12, 0]) + b"\x00" * 14
    table = struct.pack("<B3BIHH20x", 3, 124, 1, 1, 1, 65, 13) + field + b"\x0d" + b" " + name + b"\x1a"
    assert decode_dbf(table, text_encoding("SJIS\n")) == decode_dbf(table, text_encoding("ANSI 932")) == [{"zone": "商業地域"}]
    with pytest.raises(UnicodeDecodeError):
        decode_dbf(table, text_encoding(None))
