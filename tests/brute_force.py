"""Simple, unoptimized Python reference implementations used to verify the library's results."""

import csv
import json
import re
import string
from collections import defaultdict
from datetime import date

import numpy as np

from dimkit.model import OPEN_END_DATE
from tests.support import BOM

TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def amount(text):
    digits = (text or "").replace(",", "")
    return int(digits) if re.fullmatch("[0-9]{1,12}", digits) else None


def day(text, separator="/"):
    parts = re.fullmatch(
        separator.join(["([0-9]{2})", "([0-9]{2})", "([0-9]{4})"]), text or ""
    )
    try:
        return parts and date(int(parts[3]), int(parts[2]), int(parts[1]))
    except ValueError:
        return None


def folded(name):
    return " ".join(filter(None, (name or "").translate(TO_LOWER).split(" ")))


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def current_properties(versions):
    sorted_versions = sorted(versions, key=lambda row: row["property_key"])
    return {
        row["property_id"]: row for row in sorted_versions if row["is_current"] == "Y"
    }


def parse_csv_lines(body):
    """Return the lowercased header and the fields of each data row."""
    lines = [
        line for line in re.split("\r?\n", body.removeprefix(BOM)) if line.strip(" ")
    ]
    header, *rows = csv.reader(lines or [""])
    return [name.lower() for name in header], rows


def csv_rows(body, names):
    """Yield the requested fields of each row, plus a flag set when its field count differs from the header's."""
    header, rows = parse_csv_lines(body)
    for fields in rows:
        by_name = dict(reversed(list(zip(header, fields + [None] * len(header)))))
        yield *(by_name.get(name.lower()) or None for name in names), len(
            fields
        ) != len(header)


def parse_json_items(body):
    """Parse a JSON array or a single object into a list of items. Return None for any other input."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return None
    return (
        [document]
        if isinstance(document, dict)
        else document if isinstance(document, list) else None
    )


def json_rows(body, names):
    """Yield the requested fields of each object, plus a flag set when the file is corrupt."""
    items = parse_json_items(body) if body.strip() else []
    if items is None or not all(isinstance(item, dict) for item in items):
        yield *[None] * len(names), True
        return
    for item in items:
        values = map(item.get, names)
        yield *(
            v if v is None or isinstance(v, str) else json.dumps(v, separators=",:")
            for v in values
        ), False


def merge_by_delivery(versions, records, feed, dimension):
    """Apply an SCD2 merge per delivery. Comparisons with null are not changes, and new surrogate keys are None."""
    versions = group_by(map(dict, versions), lambda row: row[dimension.key])
    latest_records = {}
    for record in sorted(records, key=lambda row: (row["load_date"], row["row_id"])):
        member = {field.name: record[field.archived] for field in feed.fields}
        member.update(
            {name: member[name].strip(" ") for name in feed.trimmed if member[name]}
        )
        latest_records[record["load_date"], member[feed.key]] = member
    for (load_date, member_id), member in latest_records.items():
        current = [row for row in versions[member_id] if row["is_current"] == "Y"]
        pairs = [
            (row[name], member[name]) for row in current for name in dimension.tracked
        ]
        if member_id is not None and (
            not current
            or any(None not in pair and pair[0] != pair[1] for pair in pairs)
        ):
            for row in current:
                row.update(end_date=load_date, is_current="N")
            versions[member_id].append(
                {
                    **member,
                    "start_date": load_date,
                    "end_date": OPEN_END_DATE,
                    "is_current": "Y",
                }
            )
    return [
        tuple(map(row.get, dimension.layout))
        for rows in versions.values()
        for row in rows
    ]


def edit_distance(source, target):
    previous_row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        row = [i]
        for j, b in enumerate(target, 1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (a != b))
            )
        previous_row = row
    return previous_row[-1]


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component[a] | component[b]
        component.update(dict.fromkeys(merged, merged))
    return component


def pagerank(edges, damping=0.85):
    """Compute exact PageRank scores by solving the linear system. Duplicate (source, target) edges add weight."""
    node_index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge})
    }
    adjacency = np.zeros((len(node_index), len(node_index)))
    for source, target in edges:
        adjacency[node_index[target], node_index[source]] += 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    restart = np.full(len(node_index), 1 - damping) / len(node_index)
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                np.eye(len(node_index)) - damping * adjacency / adjacency.sum(axis=0),
                restart,
            ).tolist(),
        )
    )
