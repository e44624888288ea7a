"""Standard-library reference parsers for files and HTML pages, used to validate the Spark jobs."""

import csv
import io
import json
import re
from html.parser import HTMLParser
from operator import itemgetter
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from prepwright.sources.datasets import CAR_FILES, STAT_PAGES
from tests.helpers import read_table_rows


def parse_integer(text, bits=32):
    match = isinstance(text, str) and re.fullmatch(r"-?[0-9]+", text)
    return (
        int(text)
        if match and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)
        else None
    )


def parse_decimal(text):
    match = isinstance(text, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text)
    return float(text) if match else None


def car(fields):
    return {
        "car_model": fields.get("car_model") or None,
        "year_of_manufacture": parse_integer(fields.get("year_of_manufacture")),
        "price": parse_decimal(fields.get("price")),
        "fuel": fields.get("fuel") or None,
    }


def texts(data_dir, extension):
    """Yield ``(file_id, text)`` for ``extension`` files in path order; text is None if not UTF-8."""
    for file in sorted(
        read_table_rows(data_dir, CAR_FILES), key=itemgetter("path", "file_id")
    ):
        if file["path"].endswith(f".{extension}"):
            try:
                yield file["file_id"], file["content"].decode()
            except UnicodeDecodeError:
                yield file["file_id"], None


def parse_csv(text):
    """Parse CSV text into a header and data records."""
    lines = io.StringIO((text or "").removeprefix("\N{BOM}"), newline="")
    header, *records = [cells for cells in csv.reader(lines) if cells] or [[]]
    return header, records


def csv_cars(text):
    header, records = parse_csv(text)
    return {
        i: car(dict(reversed(list(zip(header, cells)))))
        for i, cells in enumerate(records, 1)
    }


def json_cars(text):
    """Return cars keyed by line number, with ``None`` for lines that are not JSON objects."""

    def parse_line(line):
        try:
            value = json.loads(line, parse_int=str, parse_float=str)
        except ValueError:
            return None
        return car(value) if isinstance(value, dict) else None

    return {
        i: parse_line(line)
        for i, line in enumerate(text.split("\n"), 1)
        if line.strip()
    }


def xml_cars(text):
    """Return cars keyed by record number, or ``None`` if the XML is malformed."""

    def get_children(node):
        return [
            child for child in node.childNodes if isinstance(child, minidom.Element)
        ]

    def get_text(node):
        return "".join(
            child.data for child in node.childNodes if isinstance(child, minidom.Text)
        )

    try:
        records = get_children(minidom.parseString(text).documentElement)
    except ExpatError:
        return None
    fields = [
        {f.tagName: get_text(f) for f in reversed(get_children(record))}
        for record in records
    ]
    return dict(enumerate(map(car, fields), 1))


def parse_files(data_dir, *extensions):
    """Yield ``(extension, file_id, cars)`` in extraction order.

    ``cars`` is keyed by record number, or is ``None`` if the file is unreadable.
    """
    parsers = {"csv": csv_cars, "json": json_cars, "xml": xml_cars}
    for extension in extensions or parsers:
        for file_id, text in texts(data_dir, extension):
            yield extension, file_id, None if text is None else parsers[extension](text)


def extract_cars(data_dir):
    return [
        {"source_format": extension, "file_id": file_id, **record}
        for extension, file_id, cars in parse_files(data_dir)
        for record in filter(None, (cars or {}).values())
    ]


class HtmlTableParser(HTMLParser):
    """Parse HTML tables into ``tables`` as ``(class, rows)`` pairs with ``[tag, text]`` cells."""

    def __init__(self, html):
        super().__init__()
        self.tables, self._cell = [], None
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append((dict(attrs).get("class"), []))
        elif tag == "tr":
            self.tables[-1][1].append([])
        elif tag in ("th", "td"):
            self._cell = [tag, ""]
            self.tables[-1][1][-1].append(self._cell)

    def handle_endtag(self, tag):
        if tag in ("th", "td", "tr", "table"):
            self._cell = None

    def handle_data(self, data):
        if self._cell and not self.cdata_elem:
            self._cell[1] += data


def read_smoking_rates(data_dir):
    """Return the fetch ID and smoking rates from the latest successful fetch of each URL."""
    fetches = sorted(
        read_table_rows(data_dir, STAT_PAGES), key=itemgetter("fetched_at", "fetch_id")
    )
    rates_by_url = {}
    for fetch in {f["url"]: f for f in fetches if f["status"] == 200}.values():
        tables = HtmlTableParser(fetch["html"]).tables
        matching_tables = [
            rows
            for classes, rows in tables
            if "responsive-enabled" in (classes or "").split()
        ]
        rates = {}
        for row in matching_tables[1][1:] if len(matching_tables) > 1 else []:
            th, td = (
                [text.strip() for tag, text in row if tag == cell_tag]
                for cell_tag in ("th", "td")
            )
            if th and len(td) > 1:
                rates[th[0]] = parse_decimal(td[0]) and parse_decimal(td[0]) / 100
        rates_by_url[fetch["url"]] = fetch["fetch_id"], rates
    return rates_by_url
