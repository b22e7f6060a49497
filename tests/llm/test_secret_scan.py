"""Test the secret scan's trigram prefilter against a full regex scan. All credentials here are fake."""

import hashlib
import random
import re
from cartoncast.llm.trigrams import Clause, build_trigram_query

ACCESS_KEY = "AKIA" + "X" * 14
HEX = "0123456789abcdef"


def matches_query(text: str, query) -> bool:
    if not isinstance(query, Clause):
        return query is None or query in text.lower()
    return {"&": all, "|": any}[query.operator](
        matches_query(text, operand) for operand in query.operands
    )


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(0)

    def generate_pattern(depth: int) -> str:
        if not depth:
            return rng.choice(
                ["a", "B", "ab", "cab", "[ab]", "[^a]", ".", "(?=a)", "(?!abc)"]
            )
        templates = [
            "{}{}",
            "{}{}",
            "({}|{})",
            "({})?{}",
            "({})+{}",
            "({})*{}",
            "({}){{2,3}}{}",
            "(?i:{}){}",
        ]
        return rng.choice(templates).format(
            generate_pattern(depth - 1), generate_pattern(depth - 1)
        )

    texts = ["".join(rng.choices("abBc", k=8)) for _ in range(300)]
    for regex in (generate_pattern(rng.randint(1, 3)) for _ in range(400)):
        query = build_trigram_query(regex)
        assert all(
            matches_query(match[0], query)
            for match in map(re.compile(regex).search, texts)
            if match
        ), regex
