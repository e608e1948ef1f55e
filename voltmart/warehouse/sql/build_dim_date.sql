-- uses: described_rows
SELECT DISTINCT date_key, model_year, decade, ev_era FROM described_rows
