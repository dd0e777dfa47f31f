-- The distinct commands, with what their bodies say.
SELECT *,
       json_type(document, '$.id') AS id_type,
       if(id_type LIKE '%BIGINT' AND try_cast(document ->> '$.id' AS BIGINT) >= 0,
          try_cast(document ->> '$.id' AS BIGINT), NULL) AS order_id,
       json_type(document, '$.address') AS address_type,
       document ->> '$.address' AS address
FROM (SELECT *, try_cast(body AS JSON) AS document FROM (SELECT DISTINCT * FROM order_commands))
