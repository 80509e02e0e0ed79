"""Reporting chains and team roll-ups against a brute-force walk of the same rows."""

from decimal import Decimal

from lakemart.plans.organisation import employee_hierarchy, manager_rollup_sales

# (employeeNumber, reportsTo): a deep chain, a broken pointer, a two-cycle with a tail,
# a self-loop and a three-cycle with a branch hanging below it.
EMPLOYEES = (
    [(1, None)] + [(i, i - 1) for i in range(2, 40)]
    + [(100, 999), (101, 100)]
    + [(200, 201), (201, 200), (202, 200), (203, 202)]
    + [(300, 300)]
    + [(400, 401), (401, 402), (402, 400), (403, 401), (404, 403)]
)


def brute_chain(emp):
    parent = dict(emp)
    out = {}
    for e in parent:
        seen, cur, steps = {e}, e, 0
        while True:
            p = parent[cur]
            if p is None or p not in parent:
                out[e] = (steps, cur, p is not None, False)
                break
            if p in seen:
                out[e] = (None, None, None, True)
                break
            seen.add(p)
            cur, steps = p, steps + 1
    return out


def brute_teams(emp, direct):
    parent = dict(emp)

    def ancestors(e):
        seen, cur = [e], e
        while parent[cur] is not None and parent[cur] in parent and parent[cur] not in seen:
            cur = parent[cur]
            seen.append(cur)
        if parent[cur] is not None and parent[cur] in seen:  # entered a cycle: add all of it
            start = parent[cur]
            c = start
            while True:
                if c not in seen:
                    seen.append(c)
                c = parent[c]
                if c == start:
                    break
        return set(seen)

    team = {e: set() for e in parent}
    for e in parent:
        for a in ancestors(e):
            team[a].add(e)
    return {e: (len(m), sum(direct.get(x, 0) for x in m)) for e, m in team.items()}


def test_hierarchy_matches_brute_force(spark):
    df = spark.createDataFrame(EMPLOYEES, "employeeNumber bigint, reportsTo bigint")
    got = {r.employeeNumber: (r.depth, r.root_employee, r.broken, r.in_cycle)
           for r in employee_hierarchy(df).collect()}
    assert got == brute_chain(EMPLOYEES)
    assert got[39] == (38, 1, False, False)
    assert got[101] == (1, 100, True, False)
    assert got[203][3] and got[300][3]


def test_team_rollup_matches_brute_force(spark):
    emp = spark.createDataFrame(EMPLOYEES, "employeeNumber bigint, reportsTo bigint")
    customers = spark.createDataFrame(
        [(10, 39), (11, 20), (12, 203), (13, 201), (14, 404), (15, None), (16, 999), (11, 20)],
        "customerNumber bigint, salesRepEmployeeNumber bigint")
    payments = spark.createDataFrame(
        [(10, Decimal("5.00")), (11, Decimal("7.25")), (12, Decimal("1.00")),
         (13, Decimal("2.00")), (14, Decimal("3.50")), (15, Decimal("9.00")),
         (16, Decimal("4.00")), (10, Decimal("-1.00"))],
        "customerNumber bigint, amount decimal(10,2)")
    # customer 11 is listed twice, so its payment counts twice for rep 20
    direct = {39: 4.0, 20: 14.5, 203: 1.0, 201: 2.0, 404: 3.5}
    want = brute_teams(EMPLOYEES, direct)
    got = {r.employeeNumber: (r.team_size, r.team_sales, r.direct_sales)
           for r in manager_rollup_sales(emp, customers, payments).collect()}
    assert {e: (s, round(t, 2)) for e, (s, t, _) in got.items()} == {
        e: (s, round(t, 2)) for e, (s, t) in want.items()}
    assert got[20][2] == 14.5 and got[1][0] == 39
