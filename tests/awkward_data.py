"""Small edge-case tables for tests. All data, including the corrupted files, is synthetic."""

import csv
import datetime as dt
import io
import random
import shutil
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow.parquet as pq

from starsift.schemas import REVIEWS, TABLES
from starsift.sources.csv_exports import EXPORT_HEADER
from tests.support import create_arrow_table

NAN, INFINITY = float("nan"), float("inf")
HEADER = ",".join(EXPORT_HEADER)
MODEL_TABLES = (
    "stop_words",
    "saved_models",
    "model_terms",
    "subword_vocab",
    "encoder_weights",
)

TEXTS = (
    None,
    "",
    " " * 11,
    "Ten chars.",
    "Eleven char",
    "😀" * 6,
    "😀" * 11,
    "N/A",
    "null",
    "<only a tag>",
    "<><>a<br/>b <two\nlines> 1 < 2 and never closed",
    "a < b < c > d > e <",
    "the and of it was",
    'She said "superb, simply superb"\r\nand left\\',
    "bare\rreturn, tab\tand vertical\x0btab\x0c ",
    "  Padded and DREADFUL!!! Why?? ",
    "Café CAFÉ cafe\u0301 naïve Straße snake_case x2 ٣٤ ½½ Ⅷth",
    "本物語の庭 and КНИГА, zero\u200bwidth no\xa0break \ufffd \ue000 \u212aelvin",
    "costs $1 &amp; [CLS] [SEP] ##ing — it’s 5€ \x00 nul \x85 \u2028 end",
    "#starts like a comment",
    "a" * 100 + " " + "a" * 101,
    "A superb, brilliant gem. " * 300 + "Finally dreadful.",
    "I loved the story and the superb ending.",
    "I hated the story, it was a dreadful chore.",
    "The plot was passable and the prose decent.",
)
EDGE_CASE_RATINGS = (3.9, 5.9, 0.5, -0.5, -1.0, 6.0, 3e9, NAN, INFINITY, None)
STARS = (1.0, 2.0, 3.0, 4.0, 5.0, 5.0, 4.0, *EDGE_CASE_RATINGS)
EDGE_CASE_VOTES = (
    "[3, 4]",
    "[0, 0]",
    "[5, 2]",
    "[007, 08]",
    "x [1, 2] [7, 9]",
    "[1,2]",
    "[1,  2]",
    "[-1, 2]",
    "[٣, ٤]",
    "[2147483647, 2147483647]",
    "[2147483648, 2]",
    "[1, 2147483648]",
    "",
    None,
)
EDGE_CASE_DATE_STRINGS = (
    "05 5, 2014",
    "5 05, 2014",
    "02 29, 2012",
    "02 29, 2013",
    "02 29, 1500",
    "10 10, 1582",
    "13 1, 2012",
    "0 1, 2012",
    "01 1, 0000",
    "06 7, 13",
    "06 7, 20134",
    " 06 7, 2013",
    "06 7, 2013\n",
    "2013-06-07",
    "",
    None,
)
EDGE_CASE_TIMESTAMPS = (
    1399248000,
    1417391999,
    1417392000,
    1420156800,
    1300000000,
    0,
    -1,
    -62135596800,
    -62135596801,
    -(2**63),
    None,
)
SKEWED_KEYS = (
    "HOT",
    "HOT",
    "HOT",
    "HOT",
    "hot",
    "HOT ",
    "",
    None,
    "a:b",
    "Ünï",
    "null",
)


def to_csv(
    records: Iterable[Sequence],
    line_terminator: str = "\n",
    quoting: int = csv.QUOTE_MINIMAL,
) -> str:
    """Serialize records to a CSV string."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
        records
    )
    return buffer.getvalue()


def to_zip(
    members: Mapping[str, str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive of text members, in the given order."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def reviews() -> list[dict]:
    """Generate random combinations of edge-case values, with rare keys and duplicate content."""
    choice = random.Random(7).choice
    value_pools = (
        SKEWED_KEYS,
        EDGE_CASE_VOTES,
        STARS,
        TEXTS,
        EDGE_CASE_DATE_STRINGS,
        SKEWED_KEYS,
        TEXTS[:9],
        TEXTS[:20],
        EDGE_CASE_TIMESTAMPS,
    )
    rows = [[choice(pool) for pool in value_pools] for _ in range(400)]
    for i, row in enumerate(rows[:60]):
        row[0], row[5] = f"item {i // 2}", f"reader {i // 3}"
    for row, epoch_seconds in zip(rows[60:], (253402300799, 253402300800, 2**63 - 1)):
        row[-1] = epoch_seconds
    rows += rows[:5]
    ids = [-(2**63), 2**63 - 1, *range(-3, len(rows))]
    return [
        dict(zip(REVIEWS.names, [review_id, *row])) for review_id, row in zip(ids, rows)
    ]


def make_csv_exports() -> list[str]:
    """Generate well-formed and malformed CSV files in various layouts, all with valid quoting."""
    records = [list(review.values()) for review in reviews()]
    return [
        to_csv([EXPORT_HEADER, *records[:150]]),
        to_csv([EXPORT_HEADER, *records[150:250]], "\r\n", csv.QUOTE_ALL),
        to_csv(
            row[:0:-1]
            for row in [[name.upper() for name in EXPORT_HEADER], *records[250:]]
        ),
        "",
        "\n\r\n",
        HEADER,
        f'\n{HEADER}\r\n\r\n0,A\n\n1,A,,4,,,,,,5,surplus\r\n,,,,,,,,,\n""\n \n2,B,,5,last,,,,,7',
        "overall,unixReviewTime,extra\n 4.5 , 12 ,x\n+.5e1,+7,\n5.,1.0,\n5d,1e3,\n0x10,٣,\n"
        "NaN,9223372036854775807,\n1e999,9223372036854775808,\nInfinity,-0,\n ,  ,\n",
        "a,,a,d,e,f\n1,2147483648,1.5,NaN,9223372036854775808,\n-2147483648, 1 ,2, 3,1\n",
    ]


def review_files() -> list[dict]:
    """Generate export rows with path-unsafe file names, including a duplicate of the first file."""
    names = [
        "a.csv",
        "../up.csv",
        "_hidden",
        ".dot",
        "",
        "a b+c%41[1]*?.CSV",
        "é:本",
        "x--y",
        "z",
    ]
    files = [*zip(names, make_csv_exports()), (names[0], make_csv_exports()[0])]
    modified_at = dt.datetime(2015, 1, 1)
    return [
        {
            "file_id": i - 1,
            "file_name": name,
            "modified_at": modified_at,
            "content": content,
        }
        for i, (name, content) in enumerate(files)
    ]


def review_archives() -> list[dict]:
    """Generate valid archives, archives without a CSV member, and corrupted archives."""
    first_csv, second_csv, *_ = make_csv_exports()
    stored = to_zip({"a.csv": first_csv}, zipfile.ZIP_STORED)
    deflated = to_zip({"a.csv": first_csv})
    contents = [
        deflated,
        deflated,
        stored,
        to_zip(
            {
                "notes.txt": "x",
                "dir.csv/": "",
                "../dir/Z é.CSV": second_csv,
                "a.csv": first_csv,
            }
        ),
        to_zip({"empty.csv": ""}),
        to_zip({"header.csv": HEADER}),
        to_zip({"a.csv.bak": first_csv}),
        to_zip({}),
        b"",
        b"<html>Not found</html>",
        deflated[: len(deflated) // 2],
        deflated[100:],
        deflated[:200] + bytes(50) + deflated[250:],
        stored[:-200] + b"?" + stored[-199:],
    ]
    return [
        {"archive_id": archive_id, "archive_name": "same.zip", "content": content}
        for archive_id, content in enumerate(contents)
    ]


def predict_requests() -> list[dict]:
    """Generate requests spanning the start of North American DST, with many duplicates."""
    start = dt.datetime(2015, 3, 7, 23, 50)
    requests = [
        {
            "request_id": n,
            "received_at": start + dt.timedelta(minutes=n * n),
            "text": text,
        }
        for n, text in enumerate(TEXTS)
    ]
    return requests + requests[::2] + requests[-2:] * 20


def batch_requests() -> list[dict]:
    """Generate batch requests on both sides of every validation limit, each duplicated."""
    batches = [
        None,
        [],
        [None],
        TEXTS,
        TEXTS[1:],
        ["superb"] * 100,
        [""] * 101,
        [None] * 101,
    ]
    received_at = dt.datetime(2015, 1, 1)
    return 2 * [
        {"batch_id": batch_id, "received_at": received_at, "texts": texts}
        for batch_id, texts in enumerate(batches)
    ]


def model_runs() -> list[dict]:
    """Generate runs tied on accuracy and start time, plus an experiment with only failed runs."""
    choice = random.Random(11).choice
    runs = [
        {
            "run_id": f"{choice('aZé')}{i}",
            "experiment": choice(["rating_prediction"] * 3 + ["Rating_prediction", ""]),
            "run_name": choice(["linear_a", "x_linear", "Linear", "encoder", None]),
            "started_at": dt.datetime(
                2014, 3, 9, choice([1, 2, 3]), 30, 0, choice([0, 1])
            ),
            "params": choice([None, [], [{"name": "a", "value": None}] * 2]),
            "accuracy": choice([0.0, 0.5, 0.75, 0.75, NAN, None]),
            "model_name": choice(
                ["rating_l1", "rating_margin", "Production", "unsaved", None]
            ),
        }
        for i in range(120)
    ]
    return [
        *runs,
        runs[0] | {"run_id": "failed", "experiment": "all failed", "accuracy": NAN},
    ]


def run_predictions() -> list[dict]:
    """Generate predictions with known and unknown run/review IDs, extreme labels and duplicates."""
    choice = random.Random(13).choice
    run_ids = [run["run_id"] for run in model_runs()[:6]] + ["never logged"]
    classes = [1, 2, 5, 5, 5, 0, -(2**31), 2**31 - 1, None]
    rows = [
        {
            "run_id": run_id,
            "review_id": review_id,
            "label": choice(classes),
            "prediction": choice(classes),
        }
        for step, run_id in enumerate(run_ids, 1)
        for review_id in range(0, 500, step**3)
    ]
    return rows + rows[::3]


def reader_ratings() -> list[dict]:
    """Generate edge-case keys and ratings with duplicates, ties and two high-volume reviewers."""
    choice = random.Random(19).choice
    reviewers = [*SKEWED_KEYS, *map(str, range(40))]
    items = [*SKEWED_KEYS, *map(str, range(25))]
    rows = [
        (choice(reviewers), choice(items), choice([*STARS, 4.0, 5.0]))
        for _ in range(1_500)
    ]
    rows += [("keen", str(item), 5.0) for item in range(700)]
    rows += [("eager", str(item), 4.5) for item in range(10, 310)]
    columns = ["rating_id", "reviewerid", "asin", "overall"]
    return [
        dict(zip(columns, [rating_id, *row]))
        for rating_id, row in enumerate(rows + rows[:99])
    ]


def embeddings() -> list[dict]:
    """Generate learnable embeddings with imbalanced labels, plus invalid rows to be skipped."""
    rng = random.Random(17)
    labels = [rng.choice([-4, 0, 0, 90]) for _ in range(90)]
    rows = [
        ([rng.gauss(label % 3 / 4, 1) for _ in range(64)], label) for label in labels
    ]
    valid_vector = [1.0] * 64
    invalid_vectors = [None, [], valid_vector[1:], [*valid_vector, 1.0]]
    invalid_vectors += [[value, *valid_vector[1:]] for value in (NAN, INFINITY, None)]
    rows += [
        (valid_vector, None),
        *((vector, 7) for vector in invalid_vectors),
        *rows[:3],
    ]
    return [
        {"vec_id": vec_id, "embedding": vector, "label": label}
        for vec_id, (vector, label) in enumerate(rows)
    ]


def write_tables(
    model_dir: str, output_dir: Path, tables: Mapping[str, list[dict]]
) -> str:
    """Write ``tables`` to a directory. Omitted model tables are copied; the rest are empty."""
    for name in TABLES:
        target = output_dir / f"{name}.parquet"
        if name in MODEL_TABLES and name not in tables:
            shutil.copyfile(Path(model_dir, target.name), target)
        else:
            pq.write_table(create_arrow_table(name, tables.get(name, [])), target)
    return str(output_dir)


def write_edge_case_tables(model_dir: str, output_dir: Path) -> str:
    """Write all edge-case tables to ``output_dir`` and return its path."""
    factories = (
        reviews,
        review_files,
        review_archives,
        predict_requests,
        batch_requests,
        model_runs,
        run_predictions,
        reader_ratings,
        embeddings,
    )
    return write_tables(
        model_dir, output_dir, {factory.__name__: factory() for factory in factories}
    )
