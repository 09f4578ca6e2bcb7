-- The extract with missing-value markers turned into NULL; all other cells unchanged.
SELECT isolate_id, date, patient, age, gender, ward, mo,
       CASE WHEN "PEN" IN ('NA', '') THEN NULL ELSE "PEN" END AS "PEN",
       CASE WHEN "OXA" IN ('NA', '') THEN NULL ELSE "OXA" END AS "OXA",
       CASE WHEN "FLC" IN ('NA', '') THEN NULL ELSE "FLC" END AS "FLC",
       CASE WHEN "AMX" IN ('NA', '') THEN NULL ELSE "AMX" END AS "AMX",
       CASE WHEN "AMC" IN ('NA', '') THEN NULL ELSE "AMC" END AS "AMC",
       CASE WHEN "AMP" IN ('NA', '') THEN NULL ELSE "AMP" END AS "AMP",
       CASE WHEN "TZP" IN ('NA', '') THEN NULL ELSE "TZP" END AS "TZP",
       CASE WHEN "CZO" IN ('NA', '') THEN NULL ELSE "CZO" END AS "CZO",
       CASE WHEN "FEP" IN ('NA', '') THEN NULL ELSE "FEP" END AS "FEP",
       CASE WHEN "CXM" IN ('NA', '') THEN NULL ELSE "CXM" END AS "CXM",
       CASE WHEN "FOX" IN ('NA', '') THEN NULL ELSE "FOX" END AS "FOX",
       CASE WHEN "CTX" IN ('NA', '') THEN NULL ELSE "CTX" END AS "CTX",
       CASE WHEN "CAZ" IN ('NA', '') THEN NULL ELSE "CAZ" END AS "CAZ",
       CASE WHEN "CRO" IN ('NA', '') THEN NULL ELSE "CRO" END AS "CRO",
       CASE WHEN "GEN" IN ('NA', '') THEN NULL ELSE "GEN" END AS "GEN",
       CASE WHEN "TOB" IN ('NA', '') THEN NULL ELSE "TOB" END AS "TOB",
       CASE WHEN "AMK" IN ('NA', '') THEN NULL ELSE "AMK" END AS "AMK",
       CASE WHEN "KAN" IN ('NA', '') THEN NULL ELSE "KAN" END AS "KAN",
       CASE WHEN "TMP" IN ('NA', '') THEN NULL ELSE "TMP" END AS "TMP",
       CASE WHEN "SXT" IN ('NA', '') THEN NULL ELSE "SXT" END AS "SXT",
       CASE WHEN "CIP" IN ('NA', '') THEN NULL ELSE "CIP" END AS "CIP",
       CASE WHEN "MFX" IN ('NA', '') THEN NULL ELSE "MFX" END AS "MFX",
       CASE WHEN "VAN" IN ('NA', '') THEN NULL ELSE "VAN" END AS "VAN",
       CASE WHEN "TEC" IN ('NA', '') THEN NULL ELSE "TEC" END AS "TEC",
       CASE WHEN "ERY" IN ('NA', '') THEN NULL ELSE "ERY" END AS "ERY",
       CASE WHEN "CLI" IN ('NA', '') THEN NULL ELSE "CLI" END AS "CLI",
       CASE WHEN "AZM" IN ('NA', '') THEN NULL ELSE "AZM" END AS "AZM",
       CASE WHEN "IPM" IN ('NA', '') THEN NULL ELSE "IPM" END AS "IPM",
       CASE WHEN "MEM" IN ('NA', '') THEN NULL ELSE "MEM" END AS "MEM",
       CASE WHEN "TCY" IN ('NA', '') THEN NULL ELSE "TCY" END AS "TCY",
       CASE WHEN "TGC" IN ('NA', '') THEN NULL ELSE "TGC" END AS "TGC",
       CASE WHEN "DOX" IN ('NA', '') THEN NULL ELSE "DOX" END AS "DOX",
       CASE WHEN "COL" IN ('NA', '') THEN NULL ELSE "COL" END AS "COL",
       CASE WHEN "NIT" IN ('NA', '') THEN NULL ELSE "NIT" END AS "NIT",
       CASE WHEN "FOS" IN ('NA', '') THEN NULL ELSE "FOS" END AS "FOS",
       CASE WHEN "LNZ" IN ('NA', '') THEN NULL ELSE "LNZ" END AS "LNZ",
       CASE WHEN "MTR" IN ('NA', '') THEN NULL ELSE "MTR" END AS "MTR",
       CASE WHEN "CHL" IN ('NA', '') THEN NULL ELSE "CHL" END AS "CHL",
       CASE WHEN "MUP" IN ('NA', '') THEN NULL ELSE "MUP" END AS "MUP",
       CASE WHEN "RIF" IN ('NA', '') THEN NULL ELSE "RIF" END AS "RIF"
FROM isolates
