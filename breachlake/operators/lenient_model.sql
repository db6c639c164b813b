-- The lenient model of the staged extract, written as plain SQL common table expressions
-- (DuckDB dialect) over a view named sabana. It states the same rules as the Spark builders
-- independently, so tests can compare the two: dense ids in code-point order of the natural
-- key, both spellings of the top label at level 4, hashes lower-cased, and for a key with
-- several attribute tuples the tuple with the fewest NULLs, then the smallest values.
WITH f AS (
  SELECT *,
    CASE WHEN regexp_full_match(tamano_empleados_organizacion, '-?[0-9]+') THEN TRY_CAST(tamano_empleados_organizacion AS INTEGER) END AS _size,
    CASE WHEN regexp_full_match(fecha_ocurrencia, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(fecha_ocurrencia AS DATE) END AS _occurred,
    CASE WHEN regexp_full_match(fecha_deteccion, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(fecha_deteccion AS DATE) END AS _detected,
    CASE severidad_incidente WHEN 'Baja' THEN 1 WHEN 'Media' THEN 2 WHEN 'Alta' THEN 3 WHEN 'Critica' THEN 4 WHEN 'Crítica' THEN 4 END AS _severity,
    CASE WHEN regexp_full_match(registros_afectados_total, '-?[0-9]+') THEN TRY_CAST(registros_afectados_total AS INTEGER) END AS _records,
    CASE WHEN regexp_full_match(costo_estimado_total, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(costo_estimado_total AS DECIMAL(15,2)) END AS _cost,
    lower(email_hash_usuario) AS _hash,
    CASE WHEN regexp_full_match(fecha_registro_usuario, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(fecha_registro_usuario AS DATE) END AS _registered,
    CASE categoria_sensibilidad_dato WHEN 'Baja' THEN 1 WHEN 'Media' THEN 2 WHEN 'Alta' THEN 3 WHEN 'Critica' THEN 4 WHEN 'Crítica' THEN 4 END AS _sensitivity,
    CASE WHEN regexp_full_match(fecha_notificacion_usuario, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(fecha_notificacion_usuario AS DATE) END AS _notified
  FROM sabana
),
sector_economico AS (
  SELECT CAST(row_number() OVER (ORDER BY n) AS SMALLINT) AS id_sector_economico, n AS nombre_sector_economico
  FROM (SELECT DISTINCT sector_organizacion AS n FROM f WHERE sector_organizacion IS NOT NULL)
),
pais AS (
  SELECT CAST(row_number() OVER (ORDER BY n) AS SMALLINT) AS id_pais, n AS nombre_pais
  FROM (SELECT pais_organizacion AS n FROM f WHERE pais_organizacion IS NOT NULL
        UNION SELECT pais_residencia_usuario FROM f WHERE pais_residencia_usuario IS NOT NULL)
),
vector_ataque AS (
  SELECT CAST(row_number() OVER (ORDER BY n) AS SMALLINT) AS id_vector_ataque, n AS nombre_vector_ataque
  FROM (SELECT DISTINCT vector_ataque AS n FROM f WHERE vector_ataque IS NOT NULL)
),
severidad_incidente AS (
  SELECT CAST(row_number() OVER (ORDER BY lv) AS SMALLINT) AS id_severidad_incidente,
         CASE lv WHEN 1 THEN 'Baja' WHEN 2 THEN 'Media' WHEN 3 THEN 'Alta' WHEN 4 THEN 'Critica' END AS nombre_severidad_incidente,
         CAST(lv AS SMALLINT) AS nivel_severidad_incidente
  FROM (SELECT DISTINCT _severity AS lv FROM f WHERE _severity IS NOT NULL)
),
categoria_sensibilidad AS (
  SELECT CAST(row_number() OVER (ORDER BY lv) AS SMALLINT) AS id_categoria_sensibilidad,
         CASE lv WHEN 1 THEN 'Baja' WHEN 2 THEN 'Media' WHEN 3 THEN 'Alta' WHEN 4 THEN 'Critica' END AS nombre_categoria_sensibilidad,
         CAST(lv AS SMALLINT) AS nivel_categoria_sensibilidad
  FROM (SELECT DISTINCT _sensitivity AS lv FROM f WHERE _sensitivity IS NOT NULL)
),
tipo_dato_expuesto AS (
  SELECT CAST(row_number() OVER (ORDER BY t.n) AS SMALLINT) AS id_tipo_dato_expuesto, t.n AS nombre_tipo_dato_expuesto,
         c.id_categoria_sensibilidad
  FROM (SELECT tipo_dato_expuesto AS n, min(_sensitivity) AS lv FROM f
        WHERE tipo_dato_expuesto IS NOT NULL AND categoria_sensibilidad_dato IS NOT NULL GROUP BY 1) t
  JOIN categoria_sensibilidad c ON c.nivel_categoria_sensibilidad = t.lv
),
org_rows AS (
  SELECT DISTINCT f.nombre_organizacion, s.id_sector_economico, p.id_pais AS id_pais_organizacion,
         f._size AS tamano_empleado_organizacion
  FROM f JOIN sector_economico s ON s.nombre_sector_economico = f.sector_organizacion
         JOIN pais p ON p.nombre_pais = f.pais_organizacion
  WHERE f.nombre_organizacion IS NOT NULL
),
organizacion AS (
  SELECT CAST(row_number() OVER (ORDER BY nombre_organizacion) AS BIGINT) AS id_organizacion, nombre_organizacion,
         id_sector_economico, id_pais_organizacion, tamano_empleado_organizacion
  FROM (SELECT *, row_number() OVER (PARTITION BY nombre_organizacion ORDER BY
          (tamano_empleado_organizacion IS NULL)::INT, id_sector_economico, id_pais_organizacion,
          tamano_empleado_organizacion NULLS FIRST) AS rn FROM org_rows)
  WHERE rn = 1
),
breach_rows AS (
  SELECT DISTINCT f.codigo_brecha, o.id_organizacion, v.id_vector_ataque, s.id_severidad_incidente,
         f._occurred AS fecha_ocurrencia_brecha, f._detected AS fecha_deteccion_brecha,
         f._records AS registros_afectados_total_brecha, f._cost AS costo_estimado_total_brecha
  FROM f JOIN organizacion o ON o.nombre_organizacion = f.nombre_organizacion
         JOIN vector_ataque v ON v.nombre_vector_ataque = f.vector_ataque
         JOIN severidad_incidente s ON s.nivel_severidad_incidente = f._severity
  WHERE f.codigo_brecha IS NOT NULL
),
brecha_seguridad AS (
  SELECT CAST(row_number() OVER (ORDER BY codigo_brecha) AS BIGINT) AS id_brecha_seguridad, codigo_brecha, id_organizacion,
         id_vector_ataque, id_severidad_incidente, fecha_ocurrencia_brecha, fecha_deteccion_brecha,
         registros_afectados_total_brecha, costo_estimado_total_brecha
  FROM (SELECT *, row_number() OVER (PARTITION BY codigo_brecha ORDER BY
          (fecha_ocurrencia_brecha IS NULL)::INT + (fecha_deteccion_brecha IS NULL)::INT
            + (registros_afectados_total_brecha IS NULL)::INT + (costo_estimado_total_brecha IS NULL)::INT,
          id_organizacion, id_vector_ataque, id_severidad_incidente, fecha_ocurrencia_brecha NULLS FIRST,
          fecha_deteccion_brecha NULLS FIRST, registros_afectados_total_brecha NULLS FIRST,
          costo_estimado_total_brecha NULLS FIRST) AS rn FROM breach_rows)
  WHERE rn = 1
),
user_rows AS (
  SELECT DISTINCT f.codigo_usuario, f.pseudonimo_usuario, f._hash AS email_hash_usuario,
         p.id_pais AS id_pais_residencia_usuario, o.id_organizacion, f._registered AS fecha_registro_usuario
  FROM f JOIN organizacion o ON o.nombre_organizacion = f.nombre_organizacion
         JOIN pais p ON p.nombre_pais = f.pais_residencia_usuario
  WHERE f.codigo_usuario IS NOT NULL
),
usuario AS (
  SELECT CAST(row_number() OVER (ORDER BY codigo_usuario) AS BIGINT) AS id_usuario, codigo_usuario, pseudonimo_usuario,
         email_hash_usuario, id_pais_residencia_usuario, id_organizacion, fecha_registro_usuario
  FROM (SELECT *, row_number() OVER (PARTITION BY codigo_usuario ORDER BY
          (pseudonimo_usuario IS NULL)::INT + (email_hash_usuario IS NULL)::INT + (fecha_registro_usuario IS NULL)::INT,
          pseudonimo_usuario NULLS FIRST, email_hash_usuario NULLS FIRST, id_pais_residencia_usuario, id_organizacion,
          fecha_registro_usuario NULLS FIRST) AS rn FROM user_rows)
  WHERE rn = 1
),
exposure_groups AS (
  SELECT codigo_brecha, codigo_usuario, tipo_dato_expuesto, nombre_organizacion,
         count(*) AS lineas, min(_notified) AS fecha_notificacion_usuario
  FROM f
  WHERE nombre_organizacion IS NOT NULL AND codigo_brecha IS NOT NULL AND codigo_usuario IS NOT NULL
    AND tipo_dato_expuesto IS NOT NULL
  GROUP BY 1, 2, 3, 4
),
exposure_resolved AS (
  SELECT g.*, b.id_brecha_seguridad, u.id_usuario, t.id_tipo_dato_expuesto, b.id_organizacion,
         COALESCE(b.id_brecha_seguridad IS NOT NULL AND u.id_usuario IS NOT NULL AND t.id_tipo_dato_expuesto IS NOT NULL
                  AND g.nombre_organizacion = bo.nombre_organizacion AND u.id_organizacion = b.id_organizacion, false) AS kept
  FROM exposure_groups g
  LEFT JOIN brecha_seguridad b ON b.codigo_brecha = g.codigo_brecha
  LEFT JOIN organizacion bo ON bo.id_organizacion = b.id_organizacion
  LEFT JOIN usuario u ON u.codigo_usuario = g.codigo_usuario
  LEFT JOIN tipo_dato_expuesto t ON t.nombre_tipo_dato_expuesto = g.tipo_dato_expuesto
),
brecha_usuario_tipo_dato AS (
  SELECT id_brecha_seguridad, id_usuario, id_tipo_dato_expuesto, id_organizacion, fecha_notificacion_usuario
  FROM exposure_resolved WHERE kept
)
