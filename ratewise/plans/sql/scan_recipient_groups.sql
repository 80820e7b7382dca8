-- One row per member of each distribution group; empty or null lists give one row of nulls.
SELECT position, name, description, CAST(m.member_no AS INTEGER) AS member_no, m.member
FROM recipient_groups
LEFT JOIN LATERAL (SELECT unnest(members) AS member, generate_subscripts(members, 1) AS member_no) m ON true
