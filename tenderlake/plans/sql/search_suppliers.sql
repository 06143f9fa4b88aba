m AS (SELECT supplier_id, name, bids_submitted FROM suppliers
      WHERE contains(lower(name), 'distribuidora') OR contains(lower(supplier_id), 'distribuidora'))
SELECT *, row_number() OVER (ORDER BY bids_submitted DESC, supplier_id)::INTEGER AS rank
FROM m ORDER BY rank LIMIT 50
