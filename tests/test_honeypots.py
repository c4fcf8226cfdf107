"""Tests for sessions, attacker similarity and command families. All test data is synthetic."""

import random
from itertools import combinations

from tests.support import append_input_file, at, create_df, line, collect_sorted_tuples
from tripline.operators import honeypot
from tripline.plans.honeypots import (
    discover_command_families,
    find_similar_attackers_approx,
)


def test_rebuild_sessions_orders_commands_by_time_and_deduplicates_lines(spark):
    def make_command_event(command, **fields):
        return {
            "session": "s",
            "eventid": "COWRIE.COMMAND.INPUT",
            "input": command,
            **fields,
        }

    lines = [
        line(1, make_command_event("id", timestamp=at(9).isoformat(), src_ip="late")),
        line(2, make_command_event("ls", timestamp="n/a"), second=1),
        line(3, make_command_event("ls", timestamp="n/a"), second=99),
        line(4, make_command_event("ls", src_ip="early"), second=2),
        line(5, make_command_event(None), second=3),
    ]
    assert collect_sorted_tuples(
        honeypot.rebuild_sessions(create_df(spark, "log_lines", lines))
    ) == [("s", "early", at(1), at(9), 4, 0, False, False, ["ls", "ls", "id"])]


def test_similar_attackers_have_high_recall_and_exact_jaccard_scores(spark, tmp_path):
    rng, creds_by_ip = random.Random(12), {}
    for tool in range(40):
        wordlist = [
            ("root", "shared"),
            *[(f"user{tool}", str(n)) for n in range(rng.randrange(4, 20))],
        ]
        for variant in range(6):
            creds_by_ip[f"{variant}.{tool}"] = {
                cred for cred in wordlist if variant < 2 or rng.random() < 0.8
            }
    logins = [
        {
            "eventid": "cowrie.login.failed",
            "src_ip": ip,
            "username": username,
            "password": password,
        }
        for ip, credentials in creds_by_ip.items()
        for username, password in [*credentials, ("root", None)]
    ]
    append_input_file(
        tmp_path, "log_lines", [line(*entry) for entry in enumerate(logins * 2)]
    )

    eligible_ips = sorted(ip for ip in creds_by_ip if len(creds_by_ip[ip]) >= 5)
    pairs = [
        (a, b, creds_by_ip[a] & creds_by_ip[b], creds_by_ip[a] | creds_by_ip[b])
        for a, b in combinations(eligible_ips, 2)
    ]
    scored_pairs = {
        (a, b, len(shared), len(shared) / len(union)) for a, b, shared, union in pairs
    }
    expected = {pair for pair in scored_pairs if pair[3] >= 0.6}
    actual = collect_sorted_tuples(find_similar_attackers_approx(spark, str(tmp_path)))
    assert {pair for pair in expected if pair[3] == 1} <= set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.97 * len(expected)


def test_commands_that_differ_only_in_their_arguments_share_a_template(spark, tmp_path):
    commands = [
        "wget http://a.example/x -O /tmp/x; chmod +x x",
        "WGET  http://b.example/yy -O /tmp/yy;chmod +x yy",
        "/tmp/x --port 80 192.0.2.1",
        "./yy --port 8080 192.0.2.2",
        'echo "a; b" >> ~/.profile',
        "echo 'c' >> ~/.profile",
        "uname -a",
        "uname -a",
        "uname -r",
        " ",
    ]
    lines = [
        line(n, {"eventid": "cowrie.command.input", "input": command, "session": n})
        for n, command in enumerate(commands)
    ]
    append_input_file(tmp_path, "log_lines", lines)
    families_df = discover_command_families(spark, str(tmp_path))
    assert collect_sorted_tuples(families_df, "template", "commands", "variants") == [
        ("<path> --port <num> <ip>", 2, 2),
        ("echo <text> >> ~/.profile", 2, 2),
        ("uname -a", 2, 1),
        ("uname -r", 1, 1),
        ("wget <url> -O <path> ; chmod +x <name>", 2, 2),
    ]
