"""License scanning by ordered signature rules, in built-in functions and without a shuffle.

A text's words are first intersected with the rules' keywords, and only the rules whose keyword
occurs have their pattern run. Where matches overlap, one of a higher priority suppresses the other.
At equal priority a match suppresses those that it contains, so "CC BY-NC-SA" is not also "CC BY".
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.binding import let, with_columns_computed_once
from quotelake.llm.documents import WORD_PATTERN
from quotelake.llm.license_rules import EXACT, RULES, Rule
from quotelake.llm.ranking import nested_literal

_RULE_TYPE = "struct<number: int, label: string, priority: int, pattern: string>"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """(doc_id, n_words, detections, labels, score) for every row of `docs`.

    `detections` lists all matches as (start, end, rule, label, priority, suppressed), in words from
    0 with the end exclusive, and with the rule's place in `rules`. Of equal spans at equal priority
    the earlier rule wins. `labels` are those of the matches that stand, distinct and sorted.
    `score` is 1 if a license is named exactly, 2/3 for a family, 1/3 for a hint and 0 for nothing.

    Each row is scanned on its own and whole, so ids may be null or repeat. A null or empty text
    has no words and no detections. Other columns are ignored.
    """
    words = F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD_PATTERN), 0
    )

    def scanned(words: Column) -> Column:
        detections = let(
            _find_matches(words, _filter_rules_by_keyword(words, rules)),
            _with_suppression,
        )
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            detections.alias("detections"),
        )

    rows = with_columns_computed_once(
        docs.select("doc_id", "text"), scan=let(words, scanned)
    ).select("doc_id", "scan.*")
    standing = F.filter(
        "detections", lambda match: ~match["suppressed"] & match["label"].isNotNull()
    )
    score = F.least(
        F.coalesce(F.array_max(standing["priority"]), F.lit(0)) / EXACT, F.lit(1.0)
    )
    return rows.withColumns(
        {"labels": F.sort_array(F.array_distinct(standing["label"])), "score": score}
    )


def _filter_rules_by_keyword(words: Column, rules: Sequence[Rule]) -> Column:
    """The rules whose keyword is among the `words`. Their patterns match whole words of a padded text."""
    by_keyword = defaultdict(list)
    for number, rule in enumerate(rules):
        by_keyword[rule.keyword].append(
            rule._asdict() | {"number": number, "pattern": f" ({rule.pattern})(?= )"}
        )
    table = nested_literal(by_keyword, f"map<string, array<{_RULE_TYPE}>>")
    present = F.array_intersect(
        words, nested_literal(list(by_keyword), "array<string>")
    )
    return F.flatten(F.transform(present, lambda keyword: table[keyword]))


def _find_matches(words: Column, rules: Column) -> Column:
    """All matches of the `rules`, sorted by their start.

    A rule's matches are bracketed in the text, and the brackets are then looked for among the words.
    That finds their places in one pass, however many there are. No word holds a bracket of its own.
    """

    def of_rule(text: Column, rule: Column) -> Column:
        def detection(start: Column, last: Column) -> Column:
            about = (
                rule["number"].alias("rule"),
                rule["label"].alias("label"),
                rule["priority"].alias("priority"),
            )
            return F.struct(start.alias("start"), (last + 1).alias("end"), *about)

        marked = F.split(
            F.trim(F.regexp_replace(text, rule["pattern"], F.lit(" <$1>"))), " "
        )
        return let(
            marked,
            lambda marked: F.zip_with(
                _find_marker_positions(marked, "<"),
                _find_marker_positions(marked, ">"),
                detection,
            ),
        )

    def of_rules(rules: Column) -> Column:
        def in_text(text: Column) -> Column:
            matching = F.filter(
                rules, lambda rule: F.regexp_like(text, rule["pattern"])
            )
            return F.flatten(F.transform(matching, lambda rule: of_rule(text, rule)))

        return let(
            F.when(
                F.size(rules) > 0,
                F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" ")),
            ),
            in_text,
        )

    return F.sort_array(let(rules, of_rules))


def _find_marker_positions(words: Column, mark: str) -> Column:
    return F.array_compact(
        F.transform(words, lambda word, place: F.when(word.contains(mark), place))
    )


def _with_suppression(matches: Column) -> Column:
    """Mark each of the sorted `matches` that another one beats.

    One rule's matches do not overlap. So those that overlap a match lie within a reach of it in the
    list, the longest match times the number of rules, and the work is linear in the matches.
    """

    def marked(reach: Column) -> Column:
        def mark(match: Column, place: Column) -> Column:
            nearby = F.slice(
                matches, F.greatest(place - reach, F.lit(0)) + 1, 2 * reach + 1
            )
            return match.withField(
                "suppressed", F.exists(nearby, lambda other: _suppresses(other, match))
            )

        return F.transform(matches, mark)

    longest = F.array_max(
        F.transform(matches, lambda match: match["end"] - match["start"])
    )
    return let(longest * F.size(F.array_distinct(matches["rule"])), marked)


def _suppresses(one: Column, other: Column) -> Column:
    overlaps = (one["start"] < other["end"]) & (other["start"] < one["end"])
    contains = (one["start"] <= other["start"]) & (other["end"] <= one["end"])
    is_longer = one["end"] - one["start"] > other["end"] - other["start"]
    wins_tie = (
        (one["priority"] == other["priority"])
        & contains
        & (is_longer | (one["rule"] < other["rule"]))
    )
    return overlaps & ((one["priority"] > other["priority"]) | wins_tie)
