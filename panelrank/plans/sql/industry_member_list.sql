-- Distinct members of listed industries with the list's name.
SELECT DISTINCT m.l1_code, m.l1_name, m.l2_code, m.l2_name, m.con_code, m.con_name, m.in_date, m.out_date, m.is_new, m.l1_code AS industry_code, l.name AS industry_name
FROM industry_members m JOIN (SELECT ts_code, min(name) AS name FROM industry_list GROUP BY ts_code) l ON m.l1_code = l.ts_code
