"""Compare queries with plain Python implementations to catch errors their reference SQL shares."""

import math
import re
import statistics
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import accumulate, pairwise, product
from types import SimpleNamespace

import pytest

from tallymill.plans import catalog
from tallymill.sources.tables import SCHEMAS
from tests.brute_force import count_words, radical_inverse, read_rows, words
from tests.support import assert_rows

EXPECTED = {}


def expectation(function):
    """Register a function that maps the input tables to the same-named query's expected rows."""
    EXPECTED[function.__name__] = function
    return function


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def count_line_words(lines):
    return count_words(line.line_text for line in lines)


def count_line_words_by(lines, key):
    return {
        name: count_line_words(group) for name, group in group_rows(lines, key).items()
    }


def rank_words(scores):
    return sorted(scores, key=lambda word: (-scores[word], word.encode()))


def file_counts(t):
    files = {
        file: n
        for file, n in count_line_words_by(t.text_lines, lambda r: r.file_id).items()
        if n
    }
    return files, Counter(word for counts in files.values() for word in counts)


def daily_counts(t):
    days = count_line_words_by(
        (r for r in t.text_lines if r.written_at), lambda r: r.written_at.date()
    )
    return {day: days[day] for day in sorted(days) if days[day]}


def are_finite(*values):
    return all(value is not None and math.isfinite(value) for value in values)


def valid_circles(t):
    return [
        c
        for c in t.circles
        if are_finite(c.center_x, c.center_y, c.radius) and c.radius >= 0
    ]


def contains(circle, x, y):
    dx, dy = x - circle.center_x, y - circle.center_y
    return dx * dx + dy * dy <= circle.radius * circle.radius


def range_points(t):
    """Yield the run ID and Halton points for each valid range."""
    for r in t.index_ranges:
        offset, size = r.start_offset, r.range_size
        if (
            None not in (offset, size)
            and offset >= 0
            and size > 0
            and offset + size < 2**63
        ):
            indices = range(offset + 1, offset + size + 1)
            yield r.run_id, [
                [float(radical_inverse(i, base)) for base in (2, 3)] for i in indices
            ]


def is_valid(report):
    return report.is_inside is not None and report.n is not None and report.n >= 0


def tasks_by_job(t):
    """Return (task ID, inside count, total count) for complete, non-empty tasks, grouped by job."""
    latest_counts = defaultdict(dict)
    jobs = defaultdict(list)
    for r in sorted(filter(is_valid, t.task_tallies), key=lambda r: (r.attempt, r.n)):
        latest_counts[r.job_id, r.task_id][r.is_inside] = r.n
    for (job, task), counts in latest_counts.items():
        if len(counts) == 2 and sum(counts.values()):
            jobs[job].append((task, counts[True], sum(counts.values())))
    return jobs.items()


@expectation
def word_count_diff(t):
    current = count_line_words(t.text_lines)
    previous = Counter()
    for r in t.partial_counts:
        if r.word and (r.n or 0) > 0:
            previous[r.word] += r.n
    for word in current | previous:
        a, b = current[word], previous[word]
        yield word, a, b, (
            "new" if not b else "gone" if not a else "same" if a == b else "changed"
        )


@expectation
def word_pair_counts(t):
    lines = sorted(
        {(r.file_id, r.byte_offset, r.line_id, r.line_text) for r in t.text_lines}
    )
    tokens = [(line[0], word) for line in lines for word in words(line[3])]
    pairs = Counter(
        (a, b) for (file, a), (next_file, b) in pairwise(tokens) if file == next_file
    )
    return [(*pair, n) for pair, n in pairs.items()]


@expectation
def word_rank_coverage(t):
    counts = count_line_words(t.text_lines)
    ranked, total = rank_words(counts), counts.total()
    for rank, (word, cumulative) in enumerate(
        zip(ranked, accumulate(map(counts.get, ranked))), 1
    ):
        yield word, counts[word], rank, cumulative / total


@expectation
def frequency_spectrum(t):
    counts = count_line_words(t.text_lines)
    return [(n, k, n * k / counts.total()) for n, k in Counter(counts.values()).items()]


@expectation
def corpus_profile(t):
    names = {c.corpus_id: c.corpus_name for c in t.corpora}
    corpora = group_rows(t.text_lines, lambda r: r.corpus_id)
    for corpus in {*names, *corpora}:
        lines, counts = corpora[corpus], count_line_words(corpora[corpus])
        n_files = len({r.file_id for r in lines})
        n_blank = sum(not count_line_words([r]) for r in lines)
        word_stats = counts.total(), len(counts), list(counts.values()).count(1)
        max_word_length = max(map(len, counts), default=None)
        yield corpus, names.get(corpus), n_files, len(
            lines
        ), n_blank, *word_stats, max_word_length


@expectation
def file_keywords(t):
    files, doc_freq = file_counts(t)
    for file, counts in files.items():
        scores = {
            word: n * math.log(len(files) / doc_freq[word])
            for word, n in counts.items()
        }
        top_words = rank_words(
            {word: round(score, 9) for word, score in scores.items()}
        )[:5]
        yield from (
            (file, rank, w, counts[w], scores[w]) for rank, w in enumerate(top_words, 1)
        )


@expectation
def daily_rising_words(t):
    days = daily_counts(t)
    for day, counts in days.items():
        if previous := days.get(day - timedelta(1)):
            growth = {
                w: n / (previous[w] + 1)
                for w, n in counts.items()
                if n > previous[w] + 1
            }
            for rank, word in enumerate(rank_words(growth)[:10], 1):
                yield day, rank, word, counts[word], previous[word], growth[word]


@expectation
def vocabulary_growth(t):
    seen = Counter()
    for day, counts in daily_counts(t).items():
        n_new = len(counts.keys() - seen.keys())
        seen += counts
        yield day, counts.total(), n_new, seen.total(), len(seen)


@expectation
def stop_word_share(t):
    stop_words = {r.word for r in t.stop_words}
    for key, n in count_line_words_by(
        t.text_lines, lambda r: (r.corpus_id, r.shipped_at.date())
    ).items():
        n_stop_words = sum(n[word] for word in stop_words)
        yield *key, n_stop_words, n.total() - n_stop_words, (
            n_stop_words / n.total() if n else None
        )


@expectation
def stop_config_audit(t):
    for c in t.corpora:
        lines = [r for r in t.text_lines if r.corpus_id == c.corpus_id]
        files = count_line_words_by(lines, lambda r: r.file_id).values()
        for word in set(words((c.stop_config or "").replace(",", " "))):
            yield c.corpus_id, word, sum(n[word] for n in files), sum(
                word in n for n in files
            )


@expectation
def stop_word_candidates(t):
    (files, doc_freq), counts = file_counts(t), count_line_words(t.text_lines)
    for word in doc_freq.keys() - {r.word for r in t.stop_words}:
        if 4 * doc_freq[word] >= len(files):
            yield word, counts[word], doc_freq[word], doc_freq[word] / len(files)


@expectation
def derive_stop_words(t):
    for corpus, counts in count_line_words_by(
        t.text_lines, lambda r: r.corpus_id
    ).items():
        for rank, word in enumerate(rank_words(counts), 1):
            if 100 * counts[word] <= counts.total():
                break
            yield corpus, rank, word, counts[word], counts.total()
            del counts[word]


@expectation
def count_export_audit(t):
    sorted_lines = sorted(t.count_exports, key=lambda r: r.line_no)
    for export, lines in group_rows(sorted_lines, lambda r: r.export_id).items():
        matches = [
            re.fullmatch("([^ \t\n\r\f]+)\t[0-9]{1,18}", r.raw_line or "")
            for r in lines
        ]
        valid = [match[1].encode() for match in matches if match]
        n_out_of_order = sum(b < a for a, b in pairwise(valid))
        error_counts = (
            len(lines) - len(valid),
            n_out_of_order,
            len(valid) - len(set(valid)),
        )
        yield export, len(lines), *error_counts, not any(error_counts)


@expectation
def sampled_word_count(t):
    def is_sampled(i):
        return (
            i >= 0 and 4 * radical_inverse(i, 2) < 1 and 5 * radical_inverse(i, 3) < 2
        )

    sample = [r for r in t.text_lines if is_sampled(r.line_id)]
    return [
        (word, n, n * len(t.text_lines) / len(sample))
        for word, n in count_line_words(sample).items()
    ]


@expectation
def series_uniformity(t):
    distinct = {p.point_id: p for p in t.sample_points}.values()
    for series, points in group_rows(distinct, lambda p: p.series_id).items():
        inside = [
            p for p in points if are_finite(p.x, p.y) and 0 <= p.x < 1 and 0 <= p.y < 1
        ]
        cells, mean = (
            Counter(4 * int(4 * p.x) + int(4 * p.y) for p in inside),
            len(inside) / 16,
        )
        chi_square = (
            sum((cells[cell] - mean) ** 2 / mean for cell in range(16))
            if inside
            else None
        )
        yield series, len(inside), len(points) - len(inside), chi_square


@expectation
def circle_tallies(t):
    points = [p for p in t.sample_points if None not in (p.x, p.y)]
    for c in valid_circles(t):
        inside = [p.series_id for p in points if contains(c, p.x, p.y)]
        n = len(inside)
        yield c.circle_id, n, len(points) - n, len(set(inside) - {None}), n / len(
            points
        )


@expectation
def recenter_circles(t):
    points = {
        p.point_id: (p.x, p.y) for p in t.sample_points if are_finite(p.x, p.y)
    }.values()
    for c in (SimpleNamespace(**vars(circle)) for circle in valid_circles(t)):
        initial_inside = inside = [point for point in points if contains(c, *point)]
        for _ in range(5):
            if inside:
                c.center_x, c.center_y = map(statistics.mean, zip(*inside))
            inside = [point for point in points if contains(c, *point)]
        yield c.circle_id, c.center_x, c.center_y, len(initial_inside), len(inside)


@expectation
def layer_area_estimate(t):
    points = [point for _, samples in t.range_points for point in samples]
    for layer, circles in group_rows(valid_circles(t), lambda c: c.layer_name).items():
        n_inside = sum(any(contains(c, *point) for c in circles) for point in points)
        yield layer, len(points), n_inside, n_inside / len(points)


@expectation
def run_discrepancy(t):
    for run, ranges in group_rows(t.range_points, lambda r: r[0]).items():
        cells = Counter(
            (int(16 * x), int(16 * y)) for _, samples in ranges for x, y in samples
        )
        boxes = {
            (a, b): sum(n for (x, y), n in cells.items() if x < a and y < b)
            / cells.total()
            for a, b in product(range(1, 17), repeat=2)
        }
        yield run, cells.total(), max(
            abs(a * b / 256 - share) for (a, b), share in boxes.items()
        )


@expectation
def convergence_rate_fit(t):
    circle = SimpleNamespace(center_x=0.5, center_y=0.5, radius=0.5)
    log_sizes = []
    log_errors = []
    for _, points in t.range_points:
        estimate = 4 * statistics.fmean(contains(circle, *point) for point in points)
        log_sizes.append(math.log(len(points)))
        log_errors.append(math.log(abs(estimate - math.pi)))
    yield len(log_sizes), *statistics.linear_regression(log_sizes, log_errors)


@expectation
def tally_audit(t):
    for task, rows in group_rows(
        t.task_tallies, lambda r: (r.job_id, r.task_id)
    ).items():
        attempts = {r.attempt for r in rows}
        report_keys = [(r.attempt, r.is_inside) for r in rows if is_valid(r)]
        findings = {
            "invalid": len(report_keys) < len(rows),
            "retried": len(attempts) > 1,
            "repeated": len(set(report_keys)) < len(report_keys),
            "incomplete": not {(max(attempts), True), (max(attempts), False)}
            <= set(report_keys),
        }
        yield from (
            (*task, finding) for finding, applies in findings.items() if applies
        )


@expectation
def tally_outlier_tasks(t):
    for job, tasks in tasks_by_job(t):
        p = statistics.median(inside / n for _, inside, n in tasks)
        for task, inside, n in tasks if 0 < p < 1 else ():
            if (
                abs(round(z_score := (inside - n * p) / math.sqrt(n * p * (1 - p)), 6))
                > 4
            ):
                yield job, task, inside, n - inside, z_score


@expectation
def tally_estimate_errors(t):
    for job, tasks in tasks_by_job(t):
        k, total = len(tasks), sum(n for _, _, n in tasks)
        p = sum(inside for _, inside, _ in tasks) / total
        sum_squares = sum((inside - p * n) ** 2 for _, inside, n in tasks)
        yield job, k, 4 * p, (
            4 * math.sqrt(sum_squares * k / (k - 1)) / total if k > 1 else None
        )


@pytest.fixture(scope="module")
def comparisons(spark, data_root):
    """Run all comparisons concurrently, since small inputs leave cores idle."""
    data_dir = f"{data_root}/sf0.001"
    tables = SimpleNamespace()
    for name in SCHEMAS:
        setattr(
            tables, name, [SimpleNamespace(**row) for row in read_rows(data_dir, name)]
        )
    tables.range_points = list(range_points(tables))

    def compare(name, expected):
        assert_rows(catalog()[name](spark, data_dir), expected)

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(compare, name, list(fn(tables)))
            for name, fn in EXPECTED.items()
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_plain_python(comparisons, name):
    comparisons[name].result()
