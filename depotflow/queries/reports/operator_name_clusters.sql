WITH RECURSIVE spellings AS (SELECT driver AS spelling, count(*) AS assignments FROM named_operators GROUP BY ALL),
shortened AS (
    SELECT spelling, [left(spelling, i) || substr(spelling, i + 2) FOR i IN range(length(spelling))] AS shorter
    FROM spellings),
linked AS (
    SELECT a.spelling AS a, b.spelling AS b
    FROM shortened a JOIN shortened b ON abs(length(a.spelling) - length(b.spelling)) <= 1
    WHERE list_contains(a.shorter, b.spelling) OR list_contains(b.shorter, a.spelling)
        OR list_contains([pair[1] = pair[2] FOR pair IN list_zip(a.shorter, b.shorter)], true)),
reach(spelling, other) AS (
    SELECT spelling, spelling FROM spellings
    UNION SELECT spelling, b FROM reach JOIN linked ON a = other)
SELECT s.spelling, s.assignments, first(o.spelling ORDER BY o.assignments DESC, o.spelling) AS person_name,
    count(*) AS person_spellings
FROM spellings s JOIN reach USING (spelling) JOIN spellings o ON o.spelling = other
GROUP BY ALL
