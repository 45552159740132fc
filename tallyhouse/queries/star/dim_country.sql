-- The ship-to countries as spelled. The list gives the known countries of each region and their ISO codes.
WITH regions(region, names, codes) AS (VALUES
    ('United Kingdom', ['United Kingdom'], ['GB']),
    ('Europe',
     ['EIRE', 'France', 'Germany', 'Netherlands', 'Spain', 'Portugal', 'Italy', 'Belgium', 'Switzerland', 'Austria',
      'Norway', 'Sweden', 'Denmark', 'Finland', 'Iceland', 'Poland', 'Lithuania', 'Czech Republic', 'Greece',
      'Cyprus', 'Malta', 'Channel Islands'],
     ['IE', 'FR', 'DE', 'NL', 'ES', 'PT', 'IT', 'BE', 'CH', 'AT', 'NO', 'SE', 'DK', 'FI', 'IS', 'PL', 'LT', 'CZ', 'GR',
      'CY', 'MT', 'JE']),
    ('Middle East', ['Israel', 'Lebanon', 'Bahrain', 'Saudi Arabia', 'United Arab Emirates'],
     ['IL', 'LB', 'BH', 'SA', 'AE']),
    ('Asia Pacific', ['Japan', 'Singapore', 'Hong Kong', 'Korea', 'Thailand', 'Australia'],
     ['JP', 'SG', 'HK', 'KR', 'TH', 'AU']),
    ('Americas', ['Canada', 'USA', 'Brazil', 'Bermuda', 'West Indies'], ['CA', 'US', 'BR', 'BM', NULL]),
    ('Africa', ['Nigeria', 'RSA'], ['NG', 'ZA'])
), known AS (
    SELECT unnest(names) AS country, unnest(codes) AS iso2, region FROM regions
)
SELECT (row_number() OVER (ORDER BY country))::INTEGER AS country_key, country AS country_name,
       coalesce(MAP {'EIRE': 'Ireland', 'RSA': 'South Africa', 'USA': 'United States', 'Korea': 'South Korea',
                     'European Community': 'Unspecified'}[country], country) AS country_clean,
       iso2, coalesce(region, 'Unspecified') AS region, country = 'United Kingdom' AS is_domestic
FROM (SELECT country FROM invoice_lines GROUP BY ALL HAVING country IS NOT NULL)
LEFT JOIN known USING (country)
