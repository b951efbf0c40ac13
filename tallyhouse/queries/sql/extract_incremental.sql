SELECT *, max(delivered_at) OVER () AS next_watermark
FROM src_shipments
WHERE delivered_at > TIMESTAMPTZ '2026-09-01 00:00:00+00'
