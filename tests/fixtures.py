"""Small inputs built by the tests, with the odd rows each rule must handle."""

from __future__ import annotations

from plume.schemas import FLIGHT_COLUMNS

# Seven fields that matter; the other 22 are filled with 0.
FLIGHT_ROWS = [
    # Year, UniqueCarrier, DepDelay, Origin, Dest, TaxiIn, TaxiOut
    ("2008", "AA", "5", "ATL", "JFK", "10", "20"),
    ("2008", "AA", "0", "ATL", "ORD", "6", "10"),
    ("2008", "DL", "-3", "ATL", "JFK", "NA", "12"),
    ("2008", "DL", "NA", "ATL", "ORD", "NA", "NA"),
    ("2008", "DL", "30", "JFK", "ATL", "4", "40"),
    ("2008", "DL", "1", "JFK", "ORD", "8", "x"),
    ("2008", "UA", "7", "NA", "ATL", "9", "99"),
    (None, "UA", "2", "ORD", "NA", "50", "13"),
]
BOLD = ["Year", "UniqueCarrier", "DepDelay", "Origin", "Dest", "TaxiIn", "TaxiOut"]


def full_row(short):
    values = dict(zip(BOLD, short))
    return tuple(values.get(c, "0") for c in FLIGHT_COLUMNS)


def flight_rows(extra_header: bool = False):
    rows = [full_row(r) for r in FLIGHT_ROWS]
    if extra_header:
        rows.insert(3, tuple(FLIGHT_COLUMNS))
    return rows


def flight_csv_lines(extra_header: bool = True):
    """The flight rows as file lines, with header copies, a blank line and a short row."""
    lines = [",".join(FLIGHT_COLUMNS)]
    for i, r in enumerate(FLIGHT_ROWS):
        lines.append(",".join("" if v is None else v for v in full_row(r)))
        if i == 2 and extra_header:
            lines.append(",".join(FLIGHT_COLUMNS))
    lines += ["", "2008,1,2"]
    return lines


# Like lines: valid records, a numeric blog, an element without blog, no likes, bad JSON.
LIKE_DOCS = [
    '{"likes":[{"blog":"a"},{"blog":"b"},{"blog":"c"}]}',
    '{"likes":[{"blog":"b"},{"blog":"a"},{"blog":"b"}]}',
    '{"likes":[{"blog":"9"},{"blog":"10"}]}',
    '{"likes":[{"blog":"a"},{"blog":"a"}]}',
    '{"likes":[]}',
    '{"likes":[{"blog":"a"},{"blog":"b"},{"blog":7}]}',
    '{"likes":[{"blog":"a"},{"blog":"b"},{"post":"p"}]}',
    '{"user":"u"}',
    "not json",
]

# The five-edge sample graph with its header and uneven blanks.
SAMPLE_GRAPH_CSV = "V1, V2, weight\n1, 2, 1\n1,  3, 1\n2, 3,1\n3, 4, 1\n4, 5, 2\n\n"
