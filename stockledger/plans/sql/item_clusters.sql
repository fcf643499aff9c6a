WITH RECURSIVE pairs AS (
  SELECT DISTINCT upper(trim(sku)) AS sku, trim(upc) AS upc FROM item_feed
  WHERE upper(trim(sku)) <> '' AND trim(upc) <> ''),
nodes AS (
  SELECT DISTINCT upper(trim(sku)) AS sku FROM item_feed WHERE upper(trim(sku)) <> ''),
links AS (
  SELECT DISTINCT a.sku AS a, b.sku AS b FROM pairs a JOIN pairs b ON a.upc = b.upc),
reach(sku, other) AS (
  SELECT sku, sku FROM nodes
  UNION
  SELECT r.sku, l.b FROM reach r JOIN links l ON r.other = l.a),
clusters AS (SELECT sku, MIN(other) AS cluster_id FROM reach GROUP BY sku)
SELECT c.sku, c.cluster_id, s.cluster_size
FROM clusters c JOIN (SELECT cluster_id, COUNT(*) AS cluster_size FROM clusters
                      GROUP BY cluster_id) s USING (cluster_id)
