"""Small test tables of edge-case values. All data, including the malformed files, is synthetic."""

import math
import random
from datetime import datetime, timedelta
from prepwright.sources import datasets

NUM_ROWS = 400
STRING_VALUES = [
    *(
        "a",
        "a",
        "a",
        "A",
        "a ",
        " b",
        "b\t",
        "",
        " ",
        "?",
        "null",
        "NaN",
        "#c",
        "\N{BOM}d",
    ),
    *("é", "e\u0301", "Ａ", "🚗", 'say "hi", ok', '"', '""', "back\\slash\\", "x.y`z"),
    *("two\nlines", "two\r\nlines", "carriage\rreturn", "end\n"),
]
AGES = [
    *(
        "54",
        " 54 ",
        "54.0",
        "17.9",
        "18",
        "24.5",
        "14",
        "15",
        "44",
        "45",
        "65",
        "75",
        "101",
        "-3",
    ),
    *(
        "93 58 82",
        "",
        "5.",
        ".5",
        "+5.0",
        "2.4e2",
        "1e999",
        "NaN",
        "20d",
        "５４",
        "54\n",
        "\t54",
    ),
]
CENSUS_NUMBERS = [
    *[" 39", "40", " 13.9 ", " 2147483647.9", "-0.5", "007"] * 9,
    *("", " ", " many", "2147483648", "1e3", "+4", "\t5"),
]
STATUSES = [" Divorced", "Never-married ", " divorced", "Widowed\t", " ?", " "]
VALUES_BY_TYPE = {
    "string": STRING_VALUES,
    "int": [0, 0, 1, 1, 1, 2, 3, -1, 99, 130, -(2**31), 2**31 - 1],
    "bigint": [1, 1, 1, 2, 3, 2**40],
    "float": [0.0, -0.5, 13.9, 40.0, 40.0, 1e6, 2e9, 7.0, 16.0] * 3
    + [3e9, math.nan, math.inf],
    "double": [
        0.0,
        -0.0,
        0.125,
        0.135,
        2.675,
        -1.5,
        0.5,
        4.5,
        1e-7,
        123456.789,
        1e12,
        math.nan,
    ],
}
COLUMN_VALUES = {
    "source_format": ["csv", "json", "xml", "CSV"],
    "target": [0, 0, 0, 1, 1, 1, 2, 10, -1],
    "prediction": [0, 1, 1, 3],
    "fold": [0, 1, 2, None],
    "model": ["svm_fe1", "logistic_fe1", "svm_fe2", "logistic_fe2", "Tree", "boost"],
    "params": ["c=1", "C=1"],
    "metric": ["accuracy", "accuracy", "Accuracy", "auc"],
    "flow_run_id": range(60),
    "marital_status": STATUSES,
    "income": [" low", "high ", "?"],
    "chol": AGES,
    "cigs": AGES,
    "ext_source_1": [None, math.nan],
    "cnt_fam_members": [0.1],
    "nitr": [None],
}
NON_NULL_COLUMNS = {
    *(
        "source_format",
        "received_at",
        "applied_at",
        "file_id",
        "run_id",
        "model",
        "params",
    ),
    *("scored_at", "flow_run_id", "metric", "reported_at"),
}

HEADER = b"car_model,year_of_manufacture,price,fuel"
CAR_OBJECTS = [
    ("landing/cars/", b""),
    (
        "landing/cars/a dealer/plain.csv",
        HEADER + b"\nritz,2014,5000.125,Petrol\nsx4,x,ask,\n",
    ),
    ("landing/cars/a dealer/plain.csv", HEADER + b"\nsame path,2014,1,Petrol"),
    (
        "landing/cars/bom.csv",
        b'\xef\xbb\xbfprice,"car_model"\r\n\r\n1.5," a,""b"" "\r\n2\r\n',
    ),
    (
        "landing/cars/notes.csv",
        b'notes,fuel,fuel,car_model\n"x\r\n\r\ny",CNG,LPG,"",more\n,\n \n',
    ),
    (
        "landing/cars/wide.csv",
        HEADER + b"\nbig,2147483648,9223372036854775808,\\\nneg,-0,1e3,x\n",
    ),
    ("landing/cars/header.csv", b"\n" + HEADER + b"\n"),
    ("landing/cars/empty.csv", b""),
    ("landing/cars/mark.csv", b"\xef\xbb\xbf"),
    ("landing/cars/latin.csv", HEADER + b"\nCitro\xebn,2001,1,Diesel\n"),
    ("landing/cars/upper.CSV", HEADER + b"\nloud,2001,1,Diesel\n"),
    ("landing/cars/v1.2/README", "🚗\n\nno end".encode()),
    ("landing/cars/dot.", b"\xed\xa0\x80"),
    ("landing/cars_old/.csv", HEADER + b"\nritz,1999,2.5,Diesel\n"),
    (
        "archive/lines.json",
        b'{"car_model":"caf\\u00e9 \\"x\\": 1","year_of_manufacture":"2015","price":12.50}\r\n'
        b'\n \t\n{"car_model":"cut","pri\n[{"car_model":"list"}]\n7\nnull\n"text"\n{}\n'
        b'{"price":1e3,"year_of_manufacture":2015.0,"fuel":"","extra":{"fuel":"no","n":[1,2]}}\n'
        b'{"car_model":"a"} {"car_model":"b"}\n{"car_model":"a"},{"car_model":"b"}\n'
        b"{'car_model':'single'}\n"
        b'{"price":01}\n{"price":1.}\n{"price":"1.",}\n{"Price":3,"price":null,"fuel":" x "}\n'
        b'{"car_model":"tail"}]}\n{"price" : -3.25 , "year_of_manufacture":true}',
    ),
    ("archive/empty.json", b""),
    ("archive/latin.json", b'{"car_model":"Citro\xebn"}'),
    (
        "archive/cars.xml",
        b'<?xml version="1.0" encoding="UTF-8"?><root><!-- <row/> --><row><car_model> A &amp; B '
        b"</car_model><price>1.005</price><price>2</price><fuel/></row><car><year_of_manufacture>"
        b"2010</year_of_manufacture><fuel><![CDATA[<gas>]]></fuel><x><price>3</price></x></car>"
        b"<row/></root>",
    ),
    ("archive/cut.xml", b"<root><row><car_model>lost</car_model></row><row>"),
    ("archive/none.xml", b"<root/>"),
    ("archive/empty.xml", b""),
]

RATE_PAGE = """<!DOCTYPE html>
<!-- <table class="responsive-enabled"><tr><td>no</td></tr></table> -->
<script>let t = "<table class='responsive-enabled'><tr><td>no</td></tr></table>";</script>
<a title="<table> <!-- ">1 < 2</a><table><caption>None</caption></table>
<table data-class="x" class="responsive-enabled-not"><tr><td></td></tr></table>
<table class=responsive-enabled><tr></tr><tr><th>25–34</th><td>99</td><td>9</td></tr></table>
<TABLE summary='a > b, class="c"' CLASS = 'wide  responsive-enabled'><thead>
<TR><TH>15–17</TH><TD>1</TD><TD>2</TD></TR></thead><tbody>
<tr><th scope="row">&nbsp;18&ndash;24 </th><td> <b>1</b>6.5<!-- 7 --></td><td>&lt;td&gt;</td></tr >
<tr><th>25-34</th><td>20</td><td>&amp;amp; &apos; &#150; AT&T</td></tr>
<tr><td>3.5</td><th>35&#8211;44</th><th>second</th><td> </td></tr>
<tr><th>45–54</th><td>11</td><td>1</td></tr><tr><th>45–54</th><td>12.25</td><td>1</td></tr>
<tr><th>55–64</th><td>9</td><td>1</td></tr><tr><th>55–64</th><td>np</td><td>1</td></tr>
<tr><th>65–74</th><td colspan="2">footnote<script>"</td>"</script></td></tr>
<tr><td>no band</td><td>5</td><td>it's</td></tr>
<tr><th>75 years <br/>and over</th><td>-4</td><td></td></tr></tbody></TABLE>"""


def _random_rows(rng, dataset):
    size = 5 * NUM_ROWS if dataset is datasets.HEART_EXAMS else NUM_ROWS
    rows = [
        {name: _random_value(rng, dataset, name) for name in dataset.types}
        | {dataset.row_id: i**3}
        for i in range(-10, size)
    ]
    if dataset in (datasets.CAR_LISTINGS, datasets.MODEL_PREDICTIONS):
        rows += rng.choices(rows, k=50) + rows[:1] * 150
    rng.shuffle(rows)
    return rows


def _random_value(rng, dataset, name):
    dtype = dataset.types[name]
    if name not in NON_NULL_COLUMNS and rng.random() < (
        0.4 if name == "smoke" else 0.05
    ):
        return None
    if dtype == "timestamp_ntz":
        # The base timestamp falls in the DST gap (02:00-03:00) of the test time zone.
        return datetime(2025, 3, 9, 2, 30, 0, 123456) + timedelta(
            rng.randrange(-2, 6) * 20
        )
    if name == "age":
        return rng.choice(AGES if dtype == "string" else [29, 30, 41, 50, 51])
    if name == "label" and dtype == "int":
        return rng.choice([0, 0, 1, 1, 2])
    if (
        dtype == "double"
        and name not in (*COLUMN_VALUES, "value")
        and rng.random() < 0.4
    ):
        return rng.gauss(1, 0.01)
    return rng.choice(COLUMN_VALUES.get(name, VALUES_BY_TYPE[dtype]))


def _random_census_line(rng):
    dtypes = list(datasets.CENSUS_PEOPLE.types.values())[1:]
    fields = [
        rng.choice(STATUSES if dtype == "string" else CENSUS_NUMBERS)
        for dtype in dtypes
    ]
    return ",".join([*fields, '"surplus'][: rng.choice([15] * 8 + [1, 9, 16])])


def _words(rng, vocabulary):
    return " ".join(rng.choices(vocabulary, k=rng.randrange(6)))
