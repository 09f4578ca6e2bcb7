-- Gram group of each species code.
SELECT isolate_id, mo, CASE WHEN mo IN ('B_ESCHR_COLI', 'B_KLBSL_PNMN', 'B_PSDMN_AERG', 'B_PROTS_MRBL', 'B_HLCBC_PYLR', 'B_ACINB_BUMN', 'B_ENTBC_CLOC', 'B_SERRT_MRCS') THEN 'Gram-negative'
                WHEN mo IN ('B_STPHY_AURS', 'B_STPHY_CONS', 'B_STPHY_EPDR', 'B_STPHY_HMNS', 'B_STRPT_PNMN', 'B_STRPT_PYOG', 'B_ENCCS_FCLS', 'B_ENCCS_FECM') THEN 'Gram-positive'
                ELSE 'Other/Unknown' END AS gram FROM isolates
