-- uses: media_tone_daily
SELECT row_number() OVER (ORDER BY gdelt_n_eventos DESC, fecha)::INT AS rank,
       fecha, gdelt_n_eventos, gdelt_tono_promedio
FROM media_tone_daily
QUALIFY rank <= 5
