-- uses: vessel_message_decode
WITH identities AS (
    SELECT mmsi, ship_type, destination, received_at AS identity_at
    FROM vessel_message_decode
    WHERE msg_type = 'ShipStaticData'
    QUALIFY row_number() OVER (PARTITION BY mmsi, received_at ORDER BY message_id DESC) = 1
), positions AS (
    SELECT message_id, received_at, mmsi, ship_name, latitude, longitude, sog, cog, nav_status, region AS box
    FROM vessel_message_decode
    LEFT JOIN watch_boxes ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
    WHERE msg_type = 'PositionReport'
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY priority, region) = 1
)
SELECT positions.* EXCLUDE (box), ship_type, destination, identity_at,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'desconocida'
            ELSE coalesce(box, 'region_amplia') END AS region,
       strftime(make_timestamp(epoch_us(received_at)), '%Y-%m-%d') || '_' || box AS ventana_id
FROM positions
ASOF LEFT JOIN identities ON positions.mmsi = identities.mmsi AND received_at >= identity_at
