-- Each company's latest Altman score.
-- uses: yearly_altman_scores
SELECT * FROM yearly_altman_scores QUALIFY year = max(year) OVER (PARTITION BY symbol)
