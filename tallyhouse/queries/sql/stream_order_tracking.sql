SELECT order_id, status, count(shipment_id) AS shipments, count(shipped_at) AS shipped,
       count(delivered_at) AS delivered, max(delivered_at) AS last_delivered_at,
       max(greatest(o.updated_at, s.updated_at)) AS last_updated_at
FROM silver_orders AS o LEFT JOIN silver_shipments AS s USING (order_id)
GROUP BY order_id, status
