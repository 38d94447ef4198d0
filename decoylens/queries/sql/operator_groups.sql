WITH RECURSIVE mentions AS (
    SELECT DISTINCT subnet, server FROM named_servers JOIN ipv4_hosts ON ip = src_ip
), links AS (
    SELECT subnet AS node, '//' || server AS neighbour FROM mentions
    UNION ALL
    SELECT '//' || server, subnet FROM mentions
), reachable AS (
    SELECT DISTINCT subnet, subnet AS node FROM ipv4_hosts
    UNION
    SELECT subnet, neighbour FROM reachable JOIN links USING (node)
), blocks AS (
    SELECT reachable.subnet, min(ip) AS group_id, count(*) AS group_size
    FROM reachable JOIN ipv4_hosts ON ipv4_hosts.subnet = node
    GROUP BY 1
)
SELECT ip, group_id, group_size FROM ipv4_hosts JOIN blocks USING (subnet)
