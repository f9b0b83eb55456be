"""DuckDB statements of the referral jobs, for tests."""

from trailhead.plans.sql_fragments import TYPES, followup_days_cte, referral_anchors_cte, type_counts

REFERRAL_ANCHOR_DATES_SQL = f"SELECT * FROM ({referral_anchors_cte()})"

REFERRAL_ANCHOR_RAW_ORDER_SQL = """
SELECT Email, referral_day, CAST(year(referral_day) AS VARCHAR) || CASE WHEN month(referral_day) <= 6 THEN '10' ELSE '40' END AS Term
FROM (SELECT Email, CASE WHEN regexp_full_match(substr(d, 5, 11), '[A-Za-z]{3} \\d{2} \\d{4}')
                         THEN CAST(try_strptime(substr(d, 5, 11), '%b %d %Y') AS DATE) END AS referral_day
      FROM (SELECT Email, max(Date) AS d FROM referrals WHERE Completed = 'true' AND Email IS NOT NULL GROUP BY Email))
WHERE referral_day IS NOT NULL
"""

REFERRAL_FOLLOWUP_DAYS_SQL = f"SELECT Email, Term, referral_day, Event_Type, engagement_day FROM ({followup_days_cte()})"

_WIDE = f"""
SELECT a.Email, CASE WHEN c.Email IS NOT NULL THEN a.Term END AS Term, {', '.join('c.' + t for t in TYPES)}
FROM ({referral_anchors_cte()}) a
LEFT JOIN (SELECT Email, {type_counts()} FROM ({followup_days_cte()}) GROUP BY Email) c ON a.Email = c.Email
"""

REFERRAL_ACTIVITY_WIDE_SQL = _WIDE

REFERRAL_ACTIVITY_LONG_SQL = f"""
SELECT Email, Term, Event_Type, Count FROM ({_WIDE}) w,
  (VALUES {', '.join(f"('{t}')" for t in TYPES)}) v(Event_Type),
  LATERAL (SELECT CASE v.Event_Type {' '.join(f"WHEN '{t}' THEN w.{t}" for t in TYPES)} END AS Count)
"""

REFERRAL_ACTIVITY_FILLED_SQL = f"""
SELECT a.Email, a.Term, {', '.join(f'coalesce(c.{t}, 0) AS {t}' for t in TYPES)}
FROM ({referral_anchors_cte()}) a
LEFT JOIN (SELECT Email, {type_counts()} FROM ({followup_days_cte()}) GROUP BY Email) c ON a.Email = c.Email
"""

DAYS_TO_FOLLOWUP_AFTER_REFERRAL_SQL = f"""
SELECT Email, Event_Type, min(referral_day) AS referral_day, min(engagement_day) AS first_day,
       CAST(min(engagement_day) - min(referral_day) AS INTEGER) AS days, count(*) AS active_days
FROM ({followup_days_cte()}) GROUP BY Email, Event_Type
"""

REFERRAL_FOLLOWUP_RATE_SQL = f"""
SELECT Term, count(*) AS referred, count(f.Email) AS followed, count(f.Email) / count(*) AS rate
FROM ({referral_anchors_cte()}) a LEFT JOIN (SELECT DISTINCT Email FROM ({followup_days_cte()})) f ON a.Email = f.Email
GROUP BY Term
"""

REFERRAL_SOURCE_FOLLOWUP_SQL = f"""
WITH f AS (SELECT DISTINCT Email FROM ({followup_days_cte()})),
     e AS (SELECT DISTINCT Referred_By, Email FROM referrals WHERE Completed = 'true' AND Email IS NOT NULL)
SELECT r.Referred_By, r.referrals, coalesce(x.emails, 0) AS emails, coalesce(x.followed, 0) AS followed
FROM (SELECT Referred_By, count(*) FILTER (WHERE Completed = 'true') AS referrals FROM referrals GROUP BY Referred_By) r
LEFT JOIN (SELECT e.Referred_By, count(*) AS emails, count(f.Email) AS followed FROM e LEFT JOIN f ON e.Email = f.Email GROUP BY e.Referred_By) x
  ON r.Referred_By IS NOT DISTINCT FROM x.Referred_By
"""
