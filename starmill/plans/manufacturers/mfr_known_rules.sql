-- Well-known makers, then kit and vintage families, in order of precedence.
WITH keywords AS (
    SELECT *
    FROM unnest([
        'BOEING', 'AIRBUS', 'EMBRAER', 'BOMBARDIER', 'ATR', 'SAAB', 'CESSNA', 'PIPER', 'BEECH', 'HAWKER',
        'GULFSTREAM', 'DASSAULT', 'LEARJET', 'CIRRUS', 'MOONEY', 'GRUMMAN', 'TEXTRON', 'LOCKHEED', 'BELL',
        'ROBINSON', 'SIKORSKY', 'EUROCOPTER', 'AGUSTA', 'BABY ACE', 'VANS', 'ZENITH', 'PITTS', 'GLASAIR',
        'LANCAIR', 'RUTAN', 'SONEX', 'KITFOX', 'THORP', 'PIETENPOL', 'CUBCRAFTERS', 'AERONCA', 'TAYLORCRAFT',
        'STINSON', 'LUSCOMBE', 'CHAMPION'
    ]) WITH ORDINALITY listed(keyword, precedence)
), first_matches AS (
    SELECT mfr_raw, arg_min(keyword, precedence) AS keyword
    FROM mfr_name_population
    LEFT JOIN keywords
      ON prefix(mfr_raw, keyword)
      OR CASE WHEN contains(mfr_raw, keyword)
          THEN regexp_matches(mfr_raw, '[^\pL\pN_]' || keyword || '($|[^\pL\pN_])') END
    GROUP BY mfr_raw
)
SELECT mfr_raw,
       if(regexp_matches(mfr_raw, 'MCDONNELL|MDD'), 'MCDONNELL DOUGLAS',
           replace(keyword, 'HAWKER', 'BEECH')) AS known_name
FROM first_matches
