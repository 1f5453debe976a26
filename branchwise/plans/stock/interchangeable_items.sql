WITH RECURSIVE listed AS (
    SELECT inv_mast_uid, supplier_id,
           translate(
               trim(supplier_part_no, ' '),
               'abcdefghijklmnopqrstuvwxyz',
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
           ) AS part_no
    FROM item_suppliers
), neighbours AS (
    SELECT DISTINCT a.inv_mast_uid, b.inv_mast_uid AS neighbour
    FROM listed a JOIN listed b USING (supplier_id, part_no)
    WHERE part_no <> ''
), reached AS (
    SELECT inv_mast_uid, inv_mast_uid AS other FROM item_suppliers
    UNION
    SELECT r.inv_mast_uid, n.neighbour FROM reached r JOIN neighbours n ON n.inv_mast_uid = r.other
)
SELECT inv_mast_uid, min(other) AS group_id, count(*) AS group_size
FROM reached
GROUP BY inv_mast_uid
