"""Delimited feed reading on hand-written files."""

from fundledger.sources.delimited import read_delimited_feed, sniff_delimiters


def test_mixed_delimiters_orders_bom_and_quotes(spark, tmp_path):
    # Made-up feed files: UTF-8 bytes that the reader decodes as Latin-1.
    (tmp_path / "a.csv").write_bytes(
        "\ufeffdonor_no,name,amount\nD1,\"Pérez, Ana\",10.5\nD2,,7\n".encode("utf-8"))
    (tmp_path / "b.csv").write_bytes("amount;donor_no;name\n3;D3;Núñez\n".encode("utf-8"))
    (tmp_path / "c.csv").write_bytes("donor_no\tname\tamount\nD4\t  padded \t1\n"
                                     .encode("utf-8"))
    rows = {(r["src_file"], r["line_no"]): (r["donor_no"], r["name"], r["amount"])
            for r in read_delimited_feed(spark, str(tmp_path)).collect()}
    assert rows == {("a.csv", 2): ("D1", "Pérez, Ana", "10.5"),
                    ("a.csv", 3): ("D2", None, "7"),
                    ("b.csv", 2): ("D3", "Núñez", "3"),
                    ("c.csv", 2): ("D4", "  padded ", "1")}


def test_fixed_separator_and_null_tokens(spark, tmp_path):
    (tmp_path / "x.txt").write_bytes(b"a|b\n1| NA \n2|null\n3|ok\n")
    rows = {r["line_no"]: (r["a"], r["b"])
            for r in read_delimited_feed(spark, str(tmp_path), sep="|",
                                         null_tokens=("NA", "null")).collect()}
    assert rows == {2: ("1", None), 3: ("2", None), 4: ("3", "ok")}


def test_quoted_line_breaks_and_long_headers(spark, tmp_path):
    # Made-up feed files; one has line breaks in a header name and in values.
    (tmp_path / "a b.csv").write_bytes('donor_no;"full\nname"\nD1;"Ana\nLuz ""Lu"""\nD2;"x\n\ny;z"\nD3;w\n'.encode())
    (tmp_path / "b.csv").write_bytes("donor_no;name\nD4;Núñez\n".encode())
    long = [f"column_{i:06d}" for i in range(9_000)]
    (tmp_path / "c.csv").write_bytes((",".join(long) + "\n" + "," * 8_999 + "last\n").encode())
    rows = read_delimited_feed(spark, str(tmp_path), "[ab]*.csv").collect()
    got = {(r["src_file"], r["line_no"]): (r["donor_no"], r["full\nname"], r["name"]) for r in rows}
    assert got == {("a b.csv", 2): ("D1", 'Ana\nLuz "Lu"', None), ("a b.csv", 3): ("D2", "x\n\ny;z", None),
                   ("a b.csv", 4): ("D3", "w", None), ("b.csv", 2): ("D4", None, "Núñez")}
    sniffed = sniff_delimiters(spark, str(tmp_path), "c.csv").first()
    assert sniffed["delimiter"] == "," and sniffed["header"] == ",".join(long)
