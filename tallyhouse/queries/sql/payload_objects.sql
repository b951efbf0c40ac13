-- The bronze rows whose payload is a JSON object.
SELECT * FROM bronze_rows WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
