-- Members of the last group of each exact name.
WITH w AS (
  SELECT name, arg_max(position, position) AS position FROM recipient_groups WHERE name IS NOT NULL GROUP BY name
)
SELECT g.name, g.position, CAST(m.member_no AS INTEGER) AS member_no, m.member
FROM recipient_groups g JOIN w ON g.name = w.name AND g.position = w.position
LEFT JOIN LATERAL (SELECT unnest(g.members) AS member, generate_subscripts(g.members, 1) AS member_no) m ON true
